"""Remove passages that occur elsewhere in the corpus.

Every run of ``PASSAGE_WORDS`` words that occurred before goes, wherever it begins
and ends, so a longer passage goes to its last word. Only runs whose mark, a
shorter run chosen by its hash, occurs more than once are compared. Neighbouring
runs with one mark are compared as a whole where the mark always has the same
words around it, and singly elsewhere.

Shorter passages of several lines are found by chunks: lines, wrapped at the ends
of clauses, are hashed, and a rolling hash over the line hashes decides where a
chunk ends, so a passage is mostly cut at the same places wherever it stands. Two
such cuttings run side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sparkmine.llm.hash_map import HashMap
from sparkmine.llm.hashing import mix, run_hashes, running_sums, text_slices, window_hashes, word_spans
from sparkmine.llm.storage import map_batches, written

# A chunk has this many wrapped lines and words at least, and two lines more on average.
LINES = 2
WORDS = 8
CUTTINGS = 2

# Repeated passages of this many words are always found. Each holds 32 runs of
# MARK_WORDS words, of which the one with the least hash is its mark.
PASSAGE_WORDS = 50
MARK_WORDS = PASSAGE_WORDS - 31
_DOUBLINGS = (1, 2, 4, 8, 16)

# A passage that occurs more often is compared in this many groups of documents first.
FREQUENT = 4096
GROUPS = 256

_CLAUSE_ENDS = np.zeros(256, dtype=bool)
_CLAUSE_ENDS[list(b".,;:!?")] = True


def chunk_spans(
    data: np.ndarray, offsets: np.ndarray, words: np.ndarray, sums: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each cutting the start, end and document of all chunks that are long enough.
    ``words`` holds the starts of all words, ``sums`` the running sums of ``data``."""
    closes = data == ord("\n")
    closes[1:] |= (data[1:] == ord(" ")) & _CLAUSE_ENDS[data[:-1]]
    edges = offsets[:-1][np.diff(offsets) > 0]
    starts = np.union1d(np.flatnonzero(closes[:-1]) + 1, edges)
    ends = np.append(starts[1:], len(data))
    lines = run_hashes(data, starts, ends, sums)
    first = np.searchsorted(starts, edges)
    words_before = np.searchsorted(words, np.append(starts, len(data)))
    for cutting in range(CUTTINGS):
        rolling = lines + np.uint64(cutting)
        rolling[1:] += lines[:-1] * np.uint64(3)
        opens = np.zeros(len(starts), dtype=bool)
        opens[1:] = mix(rolling[:-1]) & np.uint64(1) == 0
        opens[first] = True
        heads = np.flatnonzero(opens)
        tails = np.append(heads[1:], len(starts))
        enough = (tails - heads >= LINES) & (words_before[tails] - words_before[heads] >= WORDS)
        begin, stop = starts[heads[enough]], ends[tails[enough] - 1]
        yield begin, stop, np.searchsorted(offsets, begin, side="right") - 1


class WordRuns:
    """All runs of ``PASSAGE_WORDS`` words within one document of a slice."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, spans: tuple[np.ndarray, ...], sums: np.ndarray):
        starts, ends, firsts = spans
        self._words = run_hashes(data, starts, ends, sums)
        self._short = window_hashes(self._words, MARK_WORDS)
        marks = self._short
        for step in _DOUBLINGS:
            marks = np.minimum(marks[:-step], marks[step:])
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
        # Blanks belong to the word before them, at a document's start to its first.
        full = np.flatnonzero(np.diff(firsts))
        starts = starts.copy()
        starts[firsts[full]] = offsets[full]
        self._starts, self._ends = starts, np.minimum(np.append(starts, len(data))[1:], offsets[rows + 1])
        self._rows = rows[:len(marks)]
        self._marks = np.where(self._rows == rows[PASSAGE_WORDS - 1:], marks, np.uint64(0))

        # Neighbours with the same mark, as first and last run.
        inside = np.flatnonzero(self._marks)
        marks, rows = self._marks[inside], self._rows[inside]
        changes = np.flatnonzero((marks[1:] != marks[:-1]) | (rows[1:] != rows[:-1])) + 1
        self._first = inside[np.append(0, changes)] if len(inside) else inside
        self._last = inside[np.append(changes, len(inside)) - 1] if len(inside) else inside

    @staticmethod
    def _hashes(short: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A hash of all words from the first run's start to the last one's end."""
        total = (last - first).astype(np.uint64)
        for at in (first, last):
            # Three short runs cover a long one.
            for place in (0, MARK_WORDS, PASSAGE_WORDS - MARK_WORDS):
                total = mix(total) + short[at + place]
        return mix(total)

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """The mark of each group of neighbours and the hash of the group's words.
        A mark that a group holds twice comes with two more hashes."""
        marks, groups = self._marks[self._first], self._hashes(self._short, self._first, self._last)
        if not len(marks):
            return marks, groups
        highest = np.pad(self._marks, sum(_DOUBLINGS))
        for step in _DOUBLINGS:
            highest = np.maximum(highest[:-step], highest[step:])
        places = np.flatnonzero((highest == self._short) & (highest > 0))
        chosen = self._short[places]
        twice = chosen[1:][(chosen[1:] == chosen[:-1]) & (np.diff(places) <= sum(_DOUBLINGS) + 1)]
        return np.concatenate([marks, twice, twice]), np.concatenate([groups, np.zeros_like(twice), np.ones_like(twice)])

    def marked(self, repeated: HashMap, varied: HashMap, frequent: HashMap) -> tuple[np.ndarray, ...]:
        """Two hashes, start, end and document of what may be repeated, and whether its
        mark may be in ``frequent``: single runs where the mark may be in ``varied``,
        else whole groups."""
        maybe = np.flatnonzero(repeated.may_hold(self._marks[self._first]))
        first, last = self._first[maybe], self._last[maybe]
        single = varied.may_hold(self._marks[first])
        sizes = (last - first + 1)[single]
        runs = np.arange(sizes.sum()) + np.repeat(first[single] - np.cumsum(sizes) + sizes, sizes)
        first, last = np.append(first[~single], runs), np.append(last[~single], runs)
        other = window_hashes(mix(self._words), MARK_WORDS) if len(first) else self._short
        return (
            self._hashes(self._short, first, last), self._hashes(other, first, last),
            self._starts[first], self._ends[last + PASSAGE_WORDS - 1], self._rows[first], frequent.may_hold(self._marks[first]),
        )


def _passage_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slice's chunk hashes and marks, how often it holds them, and for marks
    a hash of the words around them."""
    for batch in batches:
        for _, _, data, offsets in text_slices(batch["text"]):
            if not len(data):
                continue
            spans, sums = word_spans(data, offsets), running_sums(data)
            marks, around = WordRuns(data, offsets, spans, sums).marks()
            yield pa.RecordBatch.from_pydict({
                "chunk": marks.view(np.int64), "n": np.ones(len(marks), dtype=np.int64), "around": around.view(np.int64),
            })
            for begin, stop, _ in chunk_spans(data, offsets, spans[0], sums):
                hashes, counts = np.unique(run_hashes(data, begin, stop, sums), return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "chunk": hashes.view(np.int64), "n": counts.astype(np.int64), "around": np.zeros(len(hashes), dtype=np.int64),
                })


def document_key() -> Column:
    """Tells rows apart that share an id; equal rows get the same result."""
    return F.xxhash64("doc_id", "text")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(_id, _key, spans): for each document, the byte ranges that repeat an earlier
    passage. The first occurrence is that of the smallest doc_id, key and place.
    """
    hashes = map_batches(docs.select("text"), _passage_hashes, "chunk long, n long, around long")
    often = written(hashes.groupBy("chunk").agg(
        F.sum("n").alias("n"), (F.min("around") != F.max("around")).alias("varied"),
    ).where("n > 1"), "repeated")
    repeated, varied = HashMap(often, "chunk"), HashMap(often.where("varied"), "chunk")
    frequent = HashMap(often.where(F.col("n") > FREQUENT), "chunk")

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, keys = batch["doc_id"], batch["_key"]
            for first, _, data, offsets in text_slices(batch["text"]):
                if not len(data):
                    continue
                spans, sums = word_spans(data, offsets), running_sums(data)
                found = [WordRuns(data, offsets, spans, sums).marked(repeated, varied, frequent)]
                for begin, stop, rows in chunk_spans(data, offsets, spans[0], sums):
                    chunks = run_hashes(data, begin, stop, sums)
                    maybe = np.flatnonzero(repeated.may_hold(chunks))
                    begin, stop = begin[maybe], stop[maybe]
                    digests = b"".join(blake2b(data[a:b], digest_size=8).digest() for a, b in zip(begin, stop, strict=True))
                    chunks = chunks[maybe]
                    found.append((chunks, np.frombuffer(digests, dtype=np.uint64), begin, stop, rows[maybe], frequent.may_hold(chunks)))
                for chunks, checks, begin, stop, rows, often in found:
                    places = pa.array(rows + first)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(chunks.view(np.int64)), pa.array(checks.view(np.int64)), doc_ids.take(places), keys.take(places),
                        pa.array((begin - offsets[rows]).astype(np.int32)), pa.array((stop - offsets[rows]).astype(np.int32)), pa.array(often),
                    ], names=["chunk", "check", "doc_id", "_key", "begin", "stop", "often"])

    found = map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), document_key().alias("_key"), "text"),
        occurrences, "chunk long, check long, doc_id long, _key long, begin int, stop int, often boolean",
    )
    # All occurrences of a passage meet in the order of their documents; those of a
    # frequent one in groups, whose first ones meet after that. A document is in one group.
    place = F.struct("doc_id", "_key", "begin", "stop")
    group = F.when(F.col("often"), F.pmod(F.col("_key"), F.lit(GROUPS))).otherwise(F.lit(0))
    met = found.withColumn("group", group).withColumn("place", place).withColumn(
        "first", F.first("place").over(Window.partitionBy("chunk", "check", "group").orderBy("place")),
    )
    is_first = F.col("place") == F.col("first")
    # A run may overlap its own first occurrence, which stays.
    begin = F.when(~is_first & (F.col("first._key") == F.col("_key")), F.greatest("begin", "first.stop")).otherwise(F.col("begin"))
    left = written(met.where(~is_first | F.col("often")).select(
        F.col("doc_id").alias("_id"), "_key", begin.alias("begin"), "stop", F.when(is_first, F.struct("chunk", "check", "place")).alias("open"),
    ), "repeats")
    later = left.where("open is null").select("_id", "_key", "begin", "stop")
    firsts = left.where("open is not null").withColumn(
        "order", F.row_number().over(Window.partitionBy("open.chunk", "open.check").orderBy("open.place")),
    )
    later = later.union(firsts.where("order > 1").select("_id", "_key", "begin", "stop"))
    return later.groupBy("_id", "_key").agg(F.collect_list(F.struct("begin", "stop")).alias("spans"))


def _without(text: str, begins: np.ndarray, stops: np.ndarray) -> tuple[str, int]:
    data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    depth = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(depth, begins, 1)
    np.add.at(depth, stops, -1)
    left = data[np.cumsum(depth[:-1]) == 0]
    return left.tobytes().decode("utf-8"), len(data) - len(left)


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and more) with repeated passages cut from ``text``,
    and ``removed_bytes``.

    Every row stays, one that only repeats others with an empty text. A null
    text stays null. Equal rows count as one and come out alike. A column named
    ``removed_bytes`` is replaced.
    """
    plain = docs.drop("removed_bytes")
    names = plain.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_columns = dict(zip(names, batch["row"].flatten(), strict=True))
            texts, removed = row_columns["text"].to_pylist(), np.zeros(len(batch), dtype=np.int64)
            spans = batch["spans"]
            begins, stops = (one.to_numpy() for one in spans.flatten().flatten())
            ends = np.cumsum(spans.value_lengths().fill_null(0).to_numpy())
            for row in np.flatnonzero(np.diff(ends, prepend=0)):
                some = slice(ends[row - 1] if row else 0, ends[row])
                texts[row], removed[row] = _without(texts[row], begins[some], stops[some])
            row_columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*row_columns.values(), pa.array(removed)], names=[*names, "removed_bytes"])

    # The row's own columns stay together, whatever their names.
    rows = plain.select(F.col("doc_id").cast("long").alias("own_id"), document_key().alias("own_key"), F.struct(*names).alias("row"))
    spans = repeated_spans(plain)
    same = (rows["own_key"] == spans["_key"]) & rows["own_id"].eqNullSafe(spans["_id"])
    joined = rows.join(spans, same, "left").select("row", "spans")
    return map_batches(joined, cut, StructType([*plain.schema, StructField("removed_bytes", LongType())]))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the passages left to them and the bytes removed."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_chunks(docs)


def drop_repeated_chunks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without repeated passages; those that held nothing else go.

    Documents with a null, empty or blank text of their own stay, as do all columns,
    whatever their names. Equal rows are treated alike.
    """
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    left = remove_repeated_chunks(rows).where((F.col("removed_bytes") == 0) | (F.trim("text") != ""))
    return left.select(*(F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns))
