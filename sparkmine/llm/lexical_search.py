"""Rank documents for benchmark items by the words they share.

For each item, the documents are reduced to the item's terms, the most frequent one
first. Documents that begin with the same terms share a path of a tree, whose nodes
keep the highest frequency of their term and the least length factor of the documents
below. They give the most that a path can score, and from the ends upwards the most
that can follow below each node. The item searches the tree depth first, best nodes
first, and leaves out all below a node that can't reach its k-th best score so far;
only documents at the nodes that are left are scored.

Scores are whole numbers, so they are the same in any order of summation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.ranking import top_n_per_group
from sparkmine.llm.hashing import LOWER, run_hashes, text_slices, word_spans
from sparkmine.llm.storage import map_batches, written

BEST = 10
# Bytes of benchmark text searched for in one pass over the documents.
ITEM_BYTES = 16 << 20
# Term frequencies of the documents that a task searches at once, and nodes that a
# search goes down from together.
HELD_ENTRIES = 1 << 22
NODES = 32

# Everything in ASCII but letters and digits parts terms.
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[code for code in range(128) if not chr(code).isalnum()]] = True


def term_hashes(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of texts: first and end row, the hashes of all terms (A-Z in
    lower case), and each text's first term."""
    for first, end, data, offsets in text_slices(column):
        starts, ends, firsts = word_spans(data, offsets, _BREAKS)
        yield first, end, run_hashes(LOWER[data], starts, ends), firsts


def saturation(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of weight, in billionths: more for a higher
    frequency ``tf`` and for a lower length factor ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class Documents:
    """A bounded number of documents by their terms, which are numbered from the most
    frequent one on.

    ``terms`` and ``tfs`` hold the documents' terms one after another, ascending
    within each, ``sizes`` their numbers, and ``m`` the length factors.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, tfs: np.ndarray, m: np.ndarray):
        self.ids, self.m = ids, m
        self._sizes, self._starts, self._terms, self._tfs = sizes, np.cumsum(sizes) - sizes, terms, tfs
        order = np.argsort(terms, kind="stable")
        self._by_term = np.repeat(np.arange(len(ids)), sizes)[order], tfs[order]
        self._edges = np.searchsorted(terms[order], np.arange(int(terms.max(initial=-1)) + 2))

    def holding(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows of all documents with ``term``, and its frequency in each."""
        some = slice(*self._edges[term:term + 2]) if term + 1 < len(self._edges) else slice(0)
        return self._by_term[0][some], self._by_term[1][some]

    def score(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The scores of some documents, each with one term at least."""
        sizes = self._sizes[rows]
        places = _ranges(self._starts[rows], sizes)
        at = np.minimum(np.searchsorted(terms, self._terms[places]), len(terms) - 1)
        gains = weights[at] * saturation(self._tfs[places], np.repeat(self.m[rows], sizes))
        return np.add.reduceat(np.where(terms[at] == self._terms[places], gains, 0), np.cumsum(sizes) - sizes)


class TermTree:
    """The paths that ``documents`` take through the ascending ``terms`` of an item."""

    def __init__(self, documents: Documents, terms: np.ndarray, weights: np.ndarray):
        self._documents, self._terms, self._weights = documents, terms, weights
        # Node 0 is the top. Each term leads the documents that hold it one node on.
        ends = np.zeros(len(documents.ids), dtype=np.int64)
        parents, gains, known = [np.array([-1])], [np.array([0])], [0, 1]
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            rows, tfs = documents.holding(term)
            above, own = np.unique(ends[rows], return_inverse=True)
            highest, least = np.zeros(len(above), dtype=np.int64), np.full(len(above), np.iinfo(np.int64).max >> 3)
            np.maximum.at(highest, own, tfs)
            np.minimum.at(least, own, documents.m[rows])
            parents.append(above)
            gains.append(weight * saturation(highest, least))
            ends[rows] = known[-1] + own
            known.append(known[-1] + len(above))
        parent, self._gain = np.concatenate(parents), np.concatenate(gains)
        self._deeper = np.zeros(known[-1], dtype=np.int64)
        for start, end in zip(known[-2:0:-1], known[:1:-1], strict=True):
            np.maximum.at(self._deeper, parent[start:end], self._gain[start:end] + self._deeper[start:end])
        self._children = np.argsort(parent, kind="stable")
        self._first_child = np.searchsorted(parent[self._children], np.arange(known[-1] + 1))
        self._ending = np.argsort(ends, kind="stable")
        self._first_ending = np.searchsorted(ends[self._ending], np.arange(known[-1] + 1))

    def search(self, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, ids) of ``best`` and of these documents. ``scored``
        counts the documents that had to be looked at."""
        scores, ids = best
        self.scored = 0
        # Nodes, the most that their own paths score, and the most of any document below.
        # A node comes a second time, as its complement, for the documents that end there.
        stack = [(np.array([0]), np.array([0]), self._deeper[:1])]
        while stack:
            nodes, sums, bounds = stack.pop()
            # A bound equal to the k-th score may hide a tie with a smaller id.
            least = scores[-1] if len(scores) == k else 1
            nodes, sums = nodes[bounds >= least], sums[bounds >= least]
            ends, nodes, sums = ~nodes[nodes < 0], nodes[nodes >= 0], sums[nodes >= 0]
            rows = self._ending[_ranges(self._first_ending[ends], self._first_ending[ends + 1] - self._first_ending[ends])]
            if len(rows):
                self.scored += len(rows)
                found = self._documents.score(rows, self._terms, self._weights)
                scores, ids = _best(np.append(scores, found), np.append(ids, self._documents.ids[rows]), k)
            counts = self._first_child[nodes + 1] - self._first_child[nodes]
            below = self._children[_ranges(self._first_child[nodes], counts)]
            through = np.repeat(sums, counts) + self._gain[below]
            ending = self._first_ending[nodes + 1] > self._first_ending[nodes]
            bounds = np.append(through + self._deeper[below], sums[ending])
            nodes, sums = np.append(below, ~nodes[ending]), np.append(through, sums[ending])
            order = np.argsort(bounds)
            order = order[np.searchsorted(bounds[order], least):]
            for start in range(-len(order) % NODES - NODES, len(order), NODES):
                some = order[max(0, start):max(0, start + NODES)]
                if len(some):
                    stack.append((nodes[some], sums[some], bounds[some]))
        return scores, ids


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """The items of ``benchmark`` (item_id, text) with the hashes of their distinct
    terms, a bounded block of text at a time. Rows that share an id are one item."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        found: dict[int | None, list[np.ndarray]] = {}
        for first, end, hashes, firsts in term_hashes(pa.array([row["text"] for row in rows], pa.string())):
            for row in range(first, end):
                found.setdefault(rows[row]["item_id"], []).append(hashes[firsts[row - first]:firsts[row - first + 1]])
        yield [(item_id, np.unique(np.concatenate(hashes))) for item_id, hashes in found.items()]


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Written table of doc_id, n (terms with repeats) and, for the terms in
    ``vocabulary`` (sorted hashes), their places there and frequencies."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hashes, firsts in term_hashes(batch["text"]):
                rows = np.repeat(np.arange(end - first), np.diff(firsts))
                at = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
                known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), dtype=bool)
                entries, tfs = np.unique(rows[known] * max(1, len(vocabulary)) + at[known], return_counts=True)
                rows, terms = np.divmod(entries, max(1, len(vocabulary)))
                offsets = pa.array(np.searchsorted(rows, np.arange(end - first + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, end - first), pa.array(np.diff(firsts)),
                    pa.ListArray.from_arrays(offsets, pa.array(terms.astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(tfs.astype(np.int32))),
                ], names=["doc_id", "n", "terms", "tfs"])

    return written(map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), vectors, "doc_id long, n long, terms array<int>, tfs array<int>",
    ), "term-vectors")


def _search_items(vectors: DataFrame, items: list[tuple[int | None, np.ndarray]], vocabulary: np.ndarray, k: int) -> DataFrame:
    """Each item's best documents of each task (item_id, doc_id, score)."""
    spark = vectors.sparkSession
    documents, length = vectors.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    counts = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(vocabulary), dtype=np.int64)
    df[counts["term"].to_numpy()] = counts["count"].to_numpy()
    by_frequency = np.argsort(-df, kind="stable")
    place = np.argsort(by_frequency)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * one + 1))) for one in df[by_frequency].tolist()], dtype=np.int64)
    wanted = [np.sort(place[np.searchsorted(vocabulary, hashes)]) for _, hashes in items]
    shared = spark.sparkContext.broadcast((place, weights, [item_id for item_id, _ in items], wanted))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, weights, names, wanted = shared.value
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(names)
        held, entries = [], 0

        def search_held() -> None:
            documents = Documents(*(np.concatenate(column) for column in zip(*held, strict=True)))
            for at, terms in enumerate(wanted):
                best[at] = TermTree(documents, terms, weights[terms]).search(best[at], k)

        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy().astype(np.int64)
            terms, tfs = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "tfs"))
            terms = place[terms]
            order = np.lexsort((terms, np.repeat(np.arange(len(batch)), sizes)))
            m = 10 + 90 * batch["n"].to_numpy() * documents // length
            held.append((batch["doc_id"].to_numpy(), sizes, terms[order], tfs[order], m))
            entries += len(terms)
            if entries > HELD_ENTRIES:
                search_held()
                held, entries = [], 0
        if held:
            search_held()
        found = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_arrays([
            pa.array([name for name, some in zip(names, found, strict=True) for _ in range(some)], pa.int64()),
            pa.array(np.concatenate([ids for _, ids in best])), pa.array(np.concatenate([scores for scores, _ in best])),
        ], names=["item_id", "doc_id", "score"])

    rows = vectors.where("doc_id is not null and size(terms) > 0")
    return map_batches(rows, search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, benchmark: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each item
    of ``benchmark`` (item_id, text): item_id, rank (from 1), doc_id and score.

    A term is a run of letters, digits and characters beyond ASCII. Only documents
    that share a term with the item can be found; ties go to the smaller doc_id.
    Null and empty texts have no terms. Rows that repeat a doc_id are ranked one by
    one, those without one count in the statistics only. Rows of ``benchmark`` that
    share an item_id are one item.
    """
    found = None
    for items in item_blocks(benchmark):
        items = [(item_id, hashes) for item_id, hashes in items if len(hashes)]
        if not items:
            continue
        vocabulary = np.unique(np.concatenate([hashes for _, hashes in items]))
        # Each block is searched for before the next one is fetched.
        some = written(_search_items(term_vectors(docs, vocabulary), items, vocabulary, k), "ranked")
        found = some if found is None else found.unionByName(some)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    return top_n_per_group(found, "item_id", [F.desc("score"), F.asc("doc_id")], k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
    )
