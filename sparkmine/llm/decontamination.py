"""Find passages of benchmark items in training documents, changed words included.

Fixed masks pick some words of every run and ignore the others; their hashes are
equal wherever two runs differ in ignored places only. Where a document's hash
meets an item's, the two are laid side by side and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.hashing import mix, run_hashes, text_slices, word_spans
from sparkmine.llm.storage import map_batches

# 1: the word counts, 0: it is ignored. Wherever the changed words of a passage
# stand, one of these masks fits between them.
MASKS = (
    "11101111", "111010001011", "10100110111", "1101010010011", "11101100011", "1100000111101", "1111100000101",
)

# The same for whole items of 8 to 12 words. Shorter ones are found word for word.
SHORT_MASKS = ("110111", "11010011", "11100011")
SHORT_WORDS = 8

# A passage is a run of at least this many words (or the whole item) of which this
# share is equal, word for word: four for each changed one.
PASSAGE_WORDS = 13
EQUAL_PER_CHANGED = 4

# Bytes of benchmark text held by a task at once; a larger benchmark is searched
# for in several passes.
BLOCK_BYTES = 16 << 20

# Everything in ASCII but letters and digits parts words.
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[code for code in range(128) if not chr(code).isalnum()]] = True

_TABLE_BITS = 20


def folded_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of texts: first and end row, word hashes in lower case
    without marks, and each text's first word."""
    for first, end, data, offsets in text_slices(pc.utf8_lower(column)):
        starts, ends, firsts = word_spans(data, offsets, _BREAKS)
        yield first, end, run_hashes(data, starts, ends), firsts


def item_masks(words: int) -> tuple[str, ...]:
    """The masks that find an item of so many words."""
    if words >= PASSAGE_WORDS:
        return MASKS
    return SHORT_MASKS if words >= SHORT_WORDS else ("1" * words,) if words else ()


def masked_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of each run of ``len(mask)`` words, by its first word."""
    count = len(words) - len(mask) + 1
    if count <= 0:
        return words[:0]
    total = np.zeros(count, dtype=np.uint64)
    for place, used in enumerate(mask):
        if used == "1":
            total *= np.uint64(0x9E3779B97F4A7C15)
            total += words[place:place + count]
    return mix(total)


def longest_run(equal: np.ndarray) -> tuple[int, int]:
    """The longest run with at least ``EQUAL_PER_CHANGED`` equal words for each
    changed one, as (start, end)."""
    sums = np.concatenate([[0], np.cumsum(np.where(equal, 1, -EQUAL_PER_CHANGED))])
    # The highest sum from each place on falls, so the last place that is high enough can be searched for.
    highest = np.maximum.accumulate(sums[::-1])
    ends = len(equal) - np.searchsorted(highest, sums)
    start = int((ends - np.arange(len(sums))).argmax())
    return start, int(ends[start])


class PassageFinder:
    """Searches texts for the passages of a block of items."""

    def __init__(self, items: list[tuple[int, str]]):
        self._ids = [item_id for item_id, _ in items]
        self._words = []
        for first, end, words, firsts in folded_words(pa.array([text for _, text in items], pa.string())):
            self._words += [words[firsts[row - first]:firsts[row - first + 1]] for row in range(first, end)]
        self._seeds = []
        by_mask: dict[str, list[int]] = {}
        for at, words in enumerate(self._words):
            for mask in item_masks(len(words)):
                by_mask.setdefault(mask, []).append(at)
        for mask, items_of_mask in by_mask.items():
            hashes = [masked_hashes(self._words[at], mask) for at in items_of_mask]
            item = np.repeat(items_of_mask, [len(one) for one in hashes])
            place = np.concatenate([np.arange(len(one)) for one in hashes])
            hashes = np.concatenate(hashes)
            order = np.argsort(hashes, kind="stable")
            table = np.zeros(1 << _TABLE_BITS, dtype=bool)
            table[hashes >> np.uint64(64 - _TABLE_BITS)] = True
            self._seeds.append((mask, hashes[order], item[order], place[order], table))

    def _shifts(self, words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Distinct (row, item, shift): the item's first word would stand at the
        row's word ``shift``."""
        found = [np.zeros((0, 3), dtype=np.int64)]
        for mask, hashes, items, places, table in self._seeds:
            own = masked_hashes(words, mask)
            at = np.flatnonzero(table[own >> np.uint64(64 - _TABLE_BITS)])
            left, right = np.searchsorted(hashes, own[at]), np.searchsorted(hashes, own[at], side="right")
            sizes = right - left
            seeds = np.arange(sizes.sum()) + np.repeat(left - np.cumsum(sizes) + sizes, sizes)
            at = np.repeat(at, sizes)
            rows = np.searchsorted(firsts, at, side="right") - 1
            inside = at + len(mask) <= firsts[rows + 1] if len(at) else np.zeros(0, dtype=bool)
            shifts = np.stack([rows, items[seeds], at - firsts[rows] - places[seeds]], axis=1)[inside]
            if "0" not in mask and len(mask) < SHORT_WORDS:
                # The whole item word for word: its first place in the text will do.
                shifts = shifts[np.unique(shifts[:, :2], axis=0, return_index=True)[1]]
            found.append(shifts)
        return np.unique(np.concatenate(found), axis=0)

    def find(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item_id, first word in the text, words, equal words) of the
        longest passage of each item in each text."""
        for first, _, words, firsts in folded_words(column):
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for row, item, shift in self._shifts(words, firsts).tolist():
                text, wanted = words[firsts[row]:firsts[row + 1]], self._words[item]
                begin, end = max(0, shift), min(len(text), shift + len(wanted))
                equal = text[begin:end] == wanted[begin - shift:end - shift]
                start, stop = longest_run(equal)
                if stop - start >= min(PASSAGE_WORDS, len(wanted)):
                    passage = (stop - start, int(equal[start:stop].sum()), begin + start)
                    best[row, item] = max(best.get((row, item), passage), passage)
            for (row, item), (length, equal, start) in sorted(best.items()):
                yield first + row, self._ids[item], start, length, equal


def item_blocks(benchmark: DataFrame) -> Iterator[PassageFinder]:
    """Finders for all items of ``benchmark`` (item_id, text), a bounded block of
    text each. Items without text are left out."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield PassageFinder([tuple(row) for row in some.collect()])


_PASSAGES = "doc_id long, item_id long, start long, length long, equal long"


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark passages in ``docs`` (doc_id, text).

    One row for each document and item that meet: doc_id, item_id, start (the
    words before the passage), length and equal (words). Items under 13 words are
    found as a whole, with one changed word in five from 8 words on and word for
    word below. So a benchmark item of one common word is found in every text that
    has the word: leave such items out of ``benchmark`` if that is not wanted.
    Null and empty texts hold no passage; rows that repeat a document repeat its
    passages.
    """
    found = None
    for finder in item_blocks(benchmark):
        def search(batches: Iterator[pa.RecordBatch], finder: PassageFinder = finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                passages = list(finder.find(batch["text"]))
                rows, items, starts, lengths, equal = zip(*passages, strict=True) if passages else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (items, starts, lengths, equal))],
                    names=["doc_id", "item_id", "start", "length", "equal"],
                )

        some = map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), search, _PASSAGES)
        found = some if found is None else found.unionByName(some)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, by the rules of
    :func:`find_passages`. Null and empty texts stay; repeated rows stay or go
    together, and all columns are kept as they are."""
    for finder in item_blocks(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], finder: PassageFinder = finder) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(len(batch), dtype=bool)
                kept[[row for row, *_ in finder.find(batch["text"])]] = False
                yield batch.filter(pa.array(kept))

        docs = map_batches(docs, clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return find_passages(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
    )


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the rows that hold a passage of the folder's benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
