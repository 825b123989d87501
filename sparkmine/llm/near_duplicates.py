"""Join documents whose sets of word shingles are alike, and group them.

Two sets are linked when their Jaccard similarity reaches a threshold. Such sets
miss few of each other's shingles, so they must share some among their first
ones in any common order:

1. The first shingles of every set, in the order of their hashes, are counted.
   Only sets of which enough occur twice go on; the others have no partner.
2. The sets left are indexed by prefixes that take rare shingles first. A rare
   shingle is an entry by itself. Frequent shingles fall into classes; two of one
   class make an entry together, and the prefix is longer by what the pairs leave
   out.
3. Of the sets below an entry, each is first compared with the next one and with the
   most typical one, on the whole sets. The most typical set has the fewest rare
   shingles; where many copies were changed in different places, that is their original.
   This joins most alike sets. Then only sets of one entry that are not yet joined are
   left to compare. Short sketches show of most unlike ones how much they differ, so
   few whole sets are fetched for nothing.

Copies count once: equal sets are one class from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.functions.joins import paired_rows
from sparkmine.llm.components import connected_components
from sparkmine.llm.hash_map import HashMap
from sparkmine.llm.hashing import mix, shingle_sets
from sparkmine.llm.storage import map_batches, written

SHINGLE_WORDS = 5
# Least similarity, in percent.
SIMILARITY = 80
# A shingle in more sets than this is frequent.
FREQUENT = 32
# Frequent shingles in a class, of a set in which all are frequent.
CLASS_SIZE = 16
# Bits of a sketch: as many longs as it takes.
SKETCH_BITS = 512


def least_shared(size: int, similarity: int) -> int:
    """Shingles that a set of ``size`` shares with each partner at least."""
    return -(-size * similarity // 100)


def prefix_size(size: int, similarity: int) -> int:
    """One more than a set of ``size`` may miss of a partner's shingles."""
    return size - least_shared(size, similarity) + 1


def set_key(shingles: np.ndarray) -> np.uint64:
    """Names a set by the sum of its mixed hashes."""
    return mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Each bit tells whether an odd number of the shingles falls on it. A shingle that
    only one of two sets has changes one bit, so sketches never differ in more bits than
    the sets in shingles."""
    falls = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((falls & 1).astype(np.uint8)).view(np.int64)


def rows_of(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Each row of each batch, and its list of longs in column ``name`` as uint64."""
    for batch in batches:
        column = batch[name]
        offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).view(np.uint64)
        for row in range(len(batch)):
            yield batch, row, values[offsets[row]:offsets[row + 1]]


def shared_prefixes(docs: DataFrame, width: int, similarity: int) -> HashMap:
    """The shingles that occur twice or more among the first ones of all texts."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, held = [], 0
            for _, shingles in shingle_sets(batch["text"], width):
                parts.append(shingles[:2 * prefix_size(len(shingles), similarity) - 1] if len(shingles) else shingles)
                held += len(parts[-1])
                if held > 1 << 18:
                    yield _counted(parts)
                    parts, held = [], 0
            if parts:
                yield _counted(parts)

    counts = map_batches(docs.select("text"), first, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return HashMap(written(counts.where("n > 1").select("shingle"), "shared-prefixes"), "shingle")


def _counted(parts: list[np.ndarray]) -> pa.RecordBatch:
    shingles, counts = np.unique(np.concatenate(parts), return_counts=True)
    return pa.RecordBatch.from_pydict({"shingle": shingles.view(np.int64), "n": counts.astype(np.int64)})


def document_sets(docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """Written table of every row's doc_id, text key, n_shingles and set key, and of the
    shingles themselves and their sketch where the set may have a partner. Empty sets
    have no key.
    """
    shared = shared_prefixes(docs, width, similarity)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, kept, sketches = [], [], [], []
            for _, shingles in shingle_sets(batch["text"], width):
                size = len(shingles)
                sizes.append(size)
                keys.append(int(set_key(shingles).view(np.int64)) if size else None)
                first = shingles[:2 * prefix_size(size, similarity) - 1] if size else shingles
                # A partner may have fewer shingles, and so fewer in its prefix.
                enough = prefix_size(least_shared(size, similarity), similarity) if size else 1
                partners = shared.may_hold(first).sum() >= enough
                kept.append(shingles.view(np.int64) if partners else None)
                sketches.append(sketch(shingles) if partners else None)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                pa.array(kept, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64())),
            ], names=["doc_id", "text_key", "n_shingles", "set_key", "shingles", "sketch"])

    return written(map_batches(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"),
        sets, "doc_id long, text_key long, n_shingles long, set_key long, shingles array<long>, sketch array<long>",
    ), "sets")


def frequent_pairs(shingles: np.ndarray, budget: int, level: int) -> np.ndarray:
    """Entries of the frequent shingles of a prefix, all of one set in common
    order: pairs of a class, until the classes without one shingle each hold
    ``budget``."""
    classes = mix(shingles ^ np.uint64(level)) % np.uint64(max(1, (1 << level) // CLASS_SIZE))
    repeats = np.ones(len(shingles), dtype=np.int64)
    repeats[np.unique(classes, return_index=True)[1]] = 0
    end = int(np.searchsorted(np.cumsum(repeats), budget)) + 1
    shingles, classes = shingles[:end], classes[:end]
    order = np.lexsort((shingles, classes))
    shingles, classes = shingles[order], classes[order]
    found = []
    for apart in range(1, len(shingles)):
        same = classes[apart:] == classes[:-apart]
        if not same.any():
            break
        found.append(mix(shingles[:-apart][same] * np.uint64(3) + shingles[apart:][same] + np.uint64(level)))
    return np.concatenate(found) if found else shingles[:0]


def prefix_entries(shingles: np.ndarray, frequent: np.ndarray, similarity: int) -> np.ndarray:
    """The index entries of a set: rare shingles first, then pairs of frequent
    ones. Sets of up to all sizes that may match use a common division into
    classes, named by the binary length of the size."""
    need, rare = prefix_size(len(shingles), similarity), shingles[~frequent]
    if len(rare) >= need:
        return rare[:need]
    size = len(shingles)
    levels = range(least_shared(size, similarity).bit_length(), (size * 100 // similarity).bit_length() + 1)
    return np.concatenate([rare, *(frequent_pairs(shingles[frequent], need - len(rare), level) for level in levels)])


def set_index(sets: DataFrame, similarity: int) -> DataFrame:
    """Written table of the index entries that several sets share: entry, set_key, size
    and the two sets to compare with first, ``next`` and ``typical``. ``sets`` holds one
    row for each distinct set: set_key, shingles."""
    counts = written(sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count > 1"), "shared")
    shared, frequent = HashMap(counts, "shingle"), HashMap(counts.where(F.col("count") > FREQUENT), "shingle")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, shingles in rows_of(batches, "shingles"):
            if shared.may_hold(shingles).sum() >= least_shared(len(shingles), similarity):
                often = frequent.may_hold(shingles)
                found = np.unique(prefix_entries(shingles, often, similarity))
                yield pa.RecordBatch.from_pydict({
                    "entry": found.view(np.int64), "set_key": np.full(len(found), batch["set_key"][row].as_py()),
                    "size": np.full(len(found), len(shingles)), "rare": np.full(len(found), 1000 * (~often).sum() // len(shingles)),
                })

    index = map_batches(sets.select("set_key", "shingles"), entries, "entry long, set_key long, size long, rare long")
    order, own = Window.partitionBy("entry").orderBy("rare", "set_key"), F.struct("set_key", "size")
    found = index.withColumns({"next": F.lead(own).over(order), "typical": F.first(own).over(order)})
    # An entry with a single set has neither another typical one nor a next one.
    return written(found.where("next is not null or typical.set_key != set_key").drop("rare"), "index")


def alike(a: Column, b: Column, similarity: int) -> Column:
    """Whether sets of ``a`` and ``b`` shingles can be alike."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * similarity


def may_be_alike(similarity: int) -> Column:
    """Whether the sketches of a pair of sets differ in no more bits than alike sets of
    their sizes may in shingles."""
    differing = sum(
        (F.bit_count(F.col("sketch_a")[at].bitwiseXOR(F.col("sketch_b")[at])) for at in range(SKETCH_BITS // 64)), F.lit(0),
    )
    return differing * (100 + similarity) <= (F.col("size_a") + F.col("size_b")) * (100 - similarity)


def verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those of ``pairs`` (a, b: set keys) whose whole sets are alike."""
    left, right = (sets.select(F.col("set_key").alias(side), F.col("shingles").alias(f"_{side}")) for side in "ab")
    common = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(left, "a").join(right, "b").where(
        common * 100 >= (F.size("_a") + F.size("_b") - common) * similarity,
    ).select("a", "b")


def similar_sets(sets: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) between set keys that join what alike pairs join. ``sets`` holds one
    row for each distinct set: set_key, shingles, sketch."""
    index = set_index(sets, similarity)
    neighbours = index.select("set_key", "size", F.explode(F.array("next", "typical")).alias("other")).where(
        (F.col("set_key") != F.col("other.set_key")) & alike(F.col("size"), F.col("other.size"), similarity),
    ).select(F.least("set_key", "other.set_key").alias("a"), F.greatest("set_key", "other.set_key").alias("b")).distinct()
    first = written(verified(written(neighbours, "neighbours"), sets, similarity), "first-links")
    joined = connected_components(first)
    grouped = written(index.join(joined, index["set_key"] == joined["node"], "left").select(
        "entry", "set_key", "size", F.coalesce("component", "set_key").alias("group"),
    ), "index-groups")
    # The largest group below an entry only meets the others, never itself. Of entries
    # with the same sets below them, one is enough.
    members = F.struct(F.sum("sets"), F.sum("total"), F.bit_xor("mixed"))
    key = F.xxhash64("set_key")
    largest = (
        grouped.groupBy("entry", "group").agg(
            F.count(F.lit(1)).alias("sets"), F.sum(key.cast("decimal(38,0)")).alias("total"), F.bit_xor(F.xxhash64(key)).alias("mixed"),
        )
        .groupBy("entry").agg(F.max_by("group", "sets").alias("largest"), F.count(F.lit(1)).alias("groups"), members.alias("members"))
        .where("groups > 1").groupBy("members").agg(F.min_by(F.struct("entry", "largest"), "entry").alias("one")).select("one.*")
    )
    open_entries = written(grouped.join(largest, "entry"), "open-entries")
    # Two sets meet below the least of the entries that they share.
    entries = open_entries.groupBy("set_key").agg(F.collect_list("entry").alias("entries"))
    meeting = written(open_entries.join(entries.join(sets.select("set_key", "sketch"), "set_key"), "set_key"), "meeting")
    left, right = (
        rows.select("entry", *(F.col(name).alias(f"{name}_{side}") for name in ("set_key", "size", "group", "entries", "sketch")))
        for rows, side in ((meeting.where("group != largest"), "a"), (meeting, "b"))
    )
    # Where both are outside the largest group, they meet from both sides.
    rest = paired_rows(left, right, "entry").where(
        (F.col("group_a") != F.col("group_b")) & alike(F.col("size_a"), F.col("size_b"), similarity) & may_be_alike(similarity)
        & (F.array_min(F.array_intersect("entries_a", "entries_b")) == F.col("entry")),
    ).select(F.least("set_key_a", "set_key_b").alias("a"), F.greatest("set_key_a", "set_key_b").alias("b")).distinct()
    return first.union(written(verified(written(rest, "rest"), sets, similarity), "more-links"))


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by chains of alike texts.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group.
    A text of fewer than ``width`` words has one shingle, its word sequence; one
    without words, or null, has none and stays alone. Rows that repeat an id are
    judged one by one. Groups of rows without an id have no component_id.
    """
    return _row_groups(docs, width, similarity).drop("text_key")


def _row_groups(docs: DataFrame, width: int, similarity: int) -> DataFrame:
    table = document_sets(docs, width, similarity)
    sets = written(table.where("shingles is not null and set_key is not null").select("set_key", "shingles", "sketch").dropDuplicates(["set_key"]), "distinct-sets")
    groups = connected_components(similar_sets(sets, similarity))
    smallest = table.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("smallest"))
    named = written(smallest.join(groups, smallest["set_key"] == groups["node"], "left").select(
        "set_key", "smallest", F.coalesce("component", "set_key").alias("group"),
    ), "groups")
    ids = named.groupBy("group").agg(F.min("smallest").alias("component_id"))
    return table.drop("shingles", "sketch").join(named.join(ids, "group").select("set_key", "component_id"), "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "text_key",
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document that names each group, which has its smallest doc_id.

    Rows that share an id are judged by their own texts; equal ones are treated alike.
    Documents without words are in no group and stay, as do those without an id. All
    columns stay as they are, whatever their names.
    """
    copies = _row_groups(docs, SHINGLE_WORDS, SIMILARITY).where("doc_id != component_id").select(
        F.col("doc_id").alias("_copy"), "text_key",
    ).distinct()
    same = (docs["doc_id"].cast("long") == copies["_copy"]) & (F.xxhash64(docs["text"]) == copies["text_key"])
    return docs.join(copies, same, "left_anti")
