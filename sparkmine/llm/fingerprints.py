"""Group documents whose 64-bit fingerprints differ in a few bits only.

A fingerprint keeps, for each bit, the majority over the hashes of a text's word
shingles, so alike texts have fingerprints that differ in few bits.

The fingerprints are searched through an index whose nodes are masked bit patterns:

1. The uppermost nodes fix a third of the bits each. Two fingerprints that differ in
   two bits agree on one of the thirds, so they meet below a common node. A node with
   many fingerprints is divided again in the same way by the bits that are left.
2. Below such a node the fingerprints are sorted by their rank in the Gray code, where
   neighbours share most bits. Bits that a whole run of them shares are factored into
   a node above the run, and so on upwards.
3. A search goes down from the top and adds up the differences met on the way. A node
   where they exceed the limit is left out with all that lies below it.

Equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.components import connected_components
from sparkmine.llm.hashing import LOWER, text_slices, word_spans
from sparkmine.llm.storage import map_batches, written

SHINGLE_WORDS = 3
HASH_SEED = 42
# Most differing bits of two linked fingerprints.
DIFFERENCES = 2
# A node with more fingerprints than this is divided.
NODE_FINGERPRINTS = 4096
# Entries under one node of the Gray order, and searches that go down together.
FANOUT = 16
SEARCHES = 512

_ALL_BITS = (1 << 64) - 1
# Hashes whose bits are counted at once.
_HASHES = 1 << 16


def single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in lower case with one space after each, their starts
    and ends, and each text's first word."""
    starts, ends, firsts = word_spans(data, offsets)
    lengths = ends - starts
    new_ends = np.cumsum(lengths + 1) - 1
    new_starts = new_ends - lengths
    joined = np.full(int(new_ends[-1]) + 1 if len(new_ends) else 0, ord(" "), dtype=np.uint8)
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    joined[places + np.repeat(new_starts, lengths)] = LOWER[data[places + np.repeat(starts, lengths)]]
    return joined.tobytes(), new_starts, new_ends, firsts


def text_fingerprints(column: pa.Array, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint (uint64) of every text.

    A bit is set if more than half of the shingles' hashes have it. A text of fewer
    than ``width`` words has its whole word sequence as its only shingle; one without
    words, or null, has fingerprint 0.
    """
    found = np.zeros(len(column), dtype=np.uint64)
    for first, end, data, offsets in text_slices(column):
        joined, starts, ends, firsts = single_spaced(data, offsets)
        words = np.diff(firsts)
        counts = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
        last = np.cumsum(counts)
        begin = np.arange(counts.sum()) - np.repeat(last - counts, counts) + np.repeat(firsts[:-1], counts)
        stop = np.minimum(begin + width, np.repeat(firsts[1:], counts)) - 1
        digest = xxhash.xxh64_intdigest
        hashes = np.array([
            digest(joined[a:b], HASH_SEED) for a, b in zip(starts[begin].tolist(), ends[stop].tolist(), strict=True)
        ], dtype="<u8")
        for row in np.flatnonzero(counts):
            found[first + row] = majority(hashes[last[row] - counts[row]:last[row]])
    return found


def majority(hashes: np.ndarray) -> np.uint64:
    """The bits that more than half of ``hashes`` have."""
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _HASHES):
        some = hashes[at:at + _HASHES].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(total * 2 > len(hashes), bitorder="little").view("<u8")[0]


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the order in which neighbours differ in one bit."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Distinct fingerprints in Gray order below nodes of the bits that they share.

    ``levels`` runs from the fingerprints upwards; each holds (mask, pattern) of its
    nodes, whose children are the next ``FANOUT`` entries of the level below. A mask
    holds the shared bits that no node above has.
    """

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints[np.argsort(gray_rank(fingerprints))]
        shared, pattern = np.full(len(fingerprints), _ALL_BITS, dtype=np.uint64), self.fingerprints
        whole = [(shared, pattern)]
        while len(pattern) > 1:
            heads = np.arange(0, len(pattern), FANOUT)
            high, low = np.bitwise_or.reduceat(pattern, heads), np.bitwise_and.reduceat(pattern | ~shared, heads)
            shared = ~(high ^ low) & np.bitwise_and.reduceat(shared, heads)
            pattern = high & shared
            whole.append((shared, pattern))
        self.levels = []
        for at, (shared, pattern) in enumerate(whole):
            if at + 1 < len(whole):
                shared = shared & ~np.repeat(whole[at + 1][0], FANOUT)[:len(shared)]
            self.levels.append((shared, pattern & shared))

    def within(self, searched: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``searched`` and in the index of all pairs with up to ``limit``
        differing bits, a bounded number of searches at a time."""
        for begin in range(0, len(searched), SEARCHES):
            some = searched[begin:begin + SEARCHES]
            search = np.arange(len(some))
            node, differing = np.zeros_like(search), np.zeros_like(search)
            for at in range(len(self.levels) - 1, -1, -1):
                mask, pattern = self.levels[at]
                differing = differing + np.bitwise_count((some[search] ^ pattern[node]) & mask[node])
                near = differing <= limit
                search, node, differing = search[near], node[near], differing[near]
                if at:
                    below = len(self.levels[at - 1][0])
                    node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                    search, differing = np.repeat(search, FANOUT), np.repeat(differing, FANOUT)
                    real = node < below
                    search, node, differing = search[real], node[real], differing[real]
            yield search + begin, node


def joined_fingerprints(fingerprints: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect distinct ``fingerprints`` as all their near pairs do: each
    fingerprint and the first of its group, without those that stand alone."""
    index = GrayIndex(fingerprints)
    group = np.arange(len(fingerprints))
    for search, node in index.within(index.fingerprints, limit):
        # Hang the two groups of every pair on the smaller one until none is left.
        while True:
            a, b = group[search], group[node]
            apart = a != b
            if not apart.any():
                break
            np.minimum.at(group, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (group != group[group]).any():
                group = group[group]
    linked = np.flatnonzero(group != np.arange(len(group)))
    return index.fingerprints[linked], index.fingerprints[group[linked]]


def parts_of(mask: int, parts: int) -> list[int]:
    """``mask`` and, in turn, one of ``parts`` equal shares of the bits outside it."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(1 << bit for bit in free[at::parts]) for at in range(parts)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def upper_nodes(fingerprints: DataFrame, limit: int, most: int = NODE_FINGERPRINTS) -> DataFrame:
    """(mask, pattern, fingerprint): the uppermost nodes that hold two to ``most``
    fingerprints, and more only where no bit is left to divide them by."""
    masks, done = [0], None
    rows = fingerprints.select(F.lit(0).cast("long").alias("mask"), "fingerprint")
    while masks:
        finer = {mask: parts_of(mask, limit + 1) for mask in masks}
        parts = F.create_map(*(F.lit(one) for mask, parts in finer.items() for one in (_signed(mask), [_signed(part) for part in parts])))
        rows = rows.select(F.explode(parts[F.col("mask")]).alias("mask"), "fingerprint").withColumn(
            "pattern", F.col("mask").bitwiseAND(F.col("fingerprint")),
        )
        sizes = written(rows.groupBy("mask", "pattern").count().where("count > 1"), "node-sizes")
        # With so few bits left, all below a node are near each other, and few.
        masks = [part for parts in finer.values() for part in parts if 64 - part.bit_count() > limit]
        large = sizes.where((F.col("count") > most) & F.col("mask").isin([_signed(mask) for mask in masks]))
        small = rows.join(sizes.join(large, ["mask", "pattern"], "left_anti").select("mask", "pattern"), ["mask", "pattern"], "left_semi")
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            break
        rows = written(rows.join(large.select("mask", "pattern"), ["mask", "pattern"], "left_semi").select("mask", "fingerprint"), "large-nodes")
    return done


def near_links(fingerprints: DataFrame, limit: int = DIFFERENCES, most: int = NODE_FINGERPRINTS) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprints`` (fingerprint: long) as
    all pairs with up to ``limit`` differing bits do."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([batch[name].to_numpy() for name in ("mask", "pattern", "fingerprint")]))
            rows = np.concatenate(held, axis=1)
            # The last node may go on in the next batch.
            edges = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
            if len(edges):
                yield _links(rows, [0, *edges.tolist()], limit)
                rows = rows[:, edges[-1]:]
            held = [rows]
        if held:
            yield _links(held[0], [0, held[0].shape[1]], limit)

    nodes = upper_nodes(fingerprints, limit, most)
    return map_batches(
        nodes.repartition("mask", "pattern").sortWithinPartitions("mask", "pattern").select("mask", "pattern", "fingerprint"),
        search, "a long, b long",
    )


def _links(rows: np.ndarray, edges: list[int], limit: int) -> pa.RecordBatch:
    found = [joined_fingerprints(rows[2, a:b].view(np.uint64), limit) for a, b in zip(edges[:-1], edges[1:], strict=True) if b - a > 1]
    a, b = (np.concatenate([one[side] for one in found]).view(np.int64) if found else np.zeros(0, dtype=np.int64) for side in (0, 1))
    return pa.RecordBatch.from_pydict({"a": a, "b": b})


def fingerprint_groups(docs: DataFrame, width: int = SHINGLE_WORDS, limit: int = DIFFERENCES) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by chains of near fingerprints.

    Returns doc_id, fingerprint (long, its 64 bits) and component_id, the smallest
    doc_id of the group. Texts without words have fingerprint 0 and are grouped by it
    like any others. Rows that repeat an id are judged one by one; a group of rows
    without an id has no component_id.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(text_fingerprints(batch["text"], width).view(np.int64))], names=["doc_id", "fingerprint"],
            )

    table = written(map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), fingerprints, "doc_id long, fingerprint long",
    ), "fingerprints")
    distinct = written(table.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("fingerprint"), limit))
    named = written(distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("group"),
    ), "fingerprint-groups")
    ids = named.groupBy("group").agg(F.min("smallest").alias("component_id"))
    return table.join(named.join(ids, "group").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, as 16 hex digits, and their groups."""
    found = fingerprint_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
