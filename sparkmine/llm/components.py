"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_root


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long), the component
    being named by its smallest node.

    Rounds of hanging each node's neighbours on the smallest of them (first the
    larger neighbours, then the smaller) turn every component into a star. The
    number of rounds grows with the logarithm of the graph's size. Links from a
    node to itself say nothing and add no node.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        root = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(root, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = smaller.union(root.select("a", F.col("root").alias("b"))).distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
