"""Readers for plain text files: lines, adjacency lists, baskets, dense
matrices and vectors.

Files are read with ``spark.read.text``, so large files split across tasks.
Where a line's position matters (matrix rows, vectors), lines are numbered
by their file split: the position within a split plus the number of lines in
the earlier splits of the same file (and in earlier files), which needs only
one small table of per-split counts on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.sources.parsers import (
    INTEGER, NUMBER, basket_items, parse_friend_lists, parse_rating_rows, parse_vectors, rating_cells, strip_bom,
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(text)``: one row per line, a leading byte-order mark removed."""
    return spark.read.text(path).select(strip_bom(F.col("value")).alias("text"))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, text)``: lines with their 0-based position across the files
    in path order.

    Each split is numbered locally with ``monotonically_increasing_id`` (which
    counts rows in read order within a task); a table of one row per split
    gives each split its offset.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    splits = raw.groupBy("_file", "_block").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One short row per file split, which adaptive execution broadcasts while it is small.
    offsets = splits.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    return raw.join(offsets, ["_file", "_block"]).select(
        (F.col("_offset") + F.col("_mono") - F.col("_first")).alias("line_no"), "text",
    )


def read_adjacency(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """``(user, friends)`` from ``USER<TAB>FRIEND,...`` lines; lines that do not
    parse are dropped, or raise with ``strict=True``."""
    lines = numbered_lines(spark, path)
    valid, invalid = parse_friend_lists(lines, "line_no", "text")
    if strict:
        bad = invalid.limit(1).collect()
        if bad:
            raise ValueError(f"unparseable adjacency line {bad[0].line_no}: {bad[0].raw!r}")
    return valid.select("user", "friends")


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """``(items)``: one basket per line, split on whitespace runs."""
    return spark.read.text(path).select(basket_items(F.col("value")).alias("items"))


def read_matrix(spark: SparkSession, path: str, width: int, keep_zeros: bool = False) -> DataFrame:
    """``(row_id, col_id, value)``: a dense integer matrix as cells with
    0-based ids; zeros (missing) dropped unless ``keep_zeros``."""
    lines = numbered_lines(spark, path).withColumnRenamed("line_no", "row_id")
    valid, _ = parse_rating_rows(lines, "row_id", "text", width, INTEGER)
    if keep_zeros:
        return valid.select("row_id", F.posexplode("values").alias("col_id", "value")).select(
            "row_id", F.col("col_id").cast("bigint"), "value")
    return rating_cells(valid)


def read_vectors(spark: SparkSession, path: str, width: int) -> DataFrame:
    """``(id, vector)``: one float vector per line, ``id`` the 0-based line number."""
    lines = numbered_lines(spark, path).withColumnRenamed("line_no", "id")
    valid, _ = parse_vectors(lines, "id", "text", width, NUMBER)
    return valid
