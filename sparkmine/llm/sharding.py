"""Assign documents to storage shards by descending a weighted hash tree.

The tree has regions, racks and shards. At every level each child draws an
exponential waiting time from a hash of the document's id and the child's name,
divided by the child's weight, and the shortest wait wins. A child's share is
its share of the weight, and a change of weight moves documents only between
the changed subtree and the rest.

A new shard opens a region of its own, so growth moves documents into the new
shard and nowhere else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.hashing import uniform
from sparkmine.llm.numbering import number_within, stored

# Bytes that a stored document takes beside its text.
ROW_BYTES = 8

SEED = 20


@dataclass(frozen=True)
class Node:
    """A region, a rack or a shard (a node without children)."""

    name: str
    weight: float
    children: tuple[Node, ...] = ()
    shard: int = -1


def parent(name: str, children: list[Node]) -> Node:
    return Node(name, sum(child.weight for child in children), tuple(children))


def shard_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal shards, numbered from 0: ``regions`` regions of
    ``racks`` racks of ``shards`` shards."""
    return parent("root", [
        parent(f"region-{r}", [
            parent(f"rack-{r}-{k}", [
                Node(f"shard-{n}", 1.0, shard=n)
                for n in range((r * racks + k) * shards, (r * racks + k + 1) * shards)
            ]) for k in range(racks)
        ]) for r in range(regions)
    ])


def shards_of(node: Node) -> list[int]:
    return [n for child in node.children for n in shards_of(child)] if node.children else [node.shard]


def with_new_shard(tree: Node, weight: float = 1.0) -> Node:
    """The tree with one more shard, alone in a new region."""
    new = max(shards_of(tree)) + 1
    rack = parent(f"rack-of-{new}", [Node(f"shard-{new}", weight, shard=new)])
    return parent("root", [*tree.children, parent(f"region-of-{new}", [rack])])


def pick_shard(tree: Node, key: Column) -> Column:
    """The shard that ``key`` reaches from the root."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return pick_shard(tree.children[0], key)
    waits = F.array(*[
        F.struct(
            (-F.log(1.0 - uniform(SEED, key, F.lit(child.name))) / child.weight).alias("wait"), F.lit(at).alias("at"),
        ) for at, child in enumerate(tree.children)
    ])
    chosen = F.array_min(waits)["at"]
    return F.get(F.array(*[pick_shard(child, key) for child in tree.children]), chosen)


def assign_shards(docs: DataFrame, tree: Node) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text) a shard and a slot in it.

    Returns doc_id, size (text bytes and ``ROW_BYTES``), text_crc32, shard,
    slot (0, 1, 2 ... within the shard) and grown_shard, the shard after one
    more is added. Only doc_id decides the shard: repeated ids meet in one
    shard, each with its own slot, and null ids count as one id. A null text
    has no bytes.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        pick_shard(tree, F.col("doc_id").cast("long")).cast("int").alias("shard"),
        pick_shard(with_new_shard(tree), F.col("doc_id").cast("long")).cast("int").alias("grown_shard"),
    )
    return number_within(stored(placed), "shard", "slot")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 24 shards: two regions of three racks of four."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return assign_shards(docs, shard_tree(2, 3, 4)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        "grown_shard",
    )
