"""Explicit schemas of the stored raw tables and a reader for them.

Reading with a declared schema keeps a job from inferring types from a
sample and fails fast when a file does not match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOOK_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

FRIEND_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

BROWSE_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("items", T.StringType()),
])

RATING_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("ratings", T.StringType()),
])

FEATURE_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

SEED_CENTERS = T.StructType([
    T.StructField("center_id", T.LongType()),
    T.StructField("seed_set", T.StringType()),
    T.StructField("center_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

IMAGE_PATCHES = T.StructType([
    T.StructField("patch_id", T.LongType()),
    T.StructField("pixels", T.ArrayType(T.IntegerType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "book_lines": BOOK_LINES,
    "friend_lines": FRIEND_LINES,
    "browse_sessions": BROWSE_SESSIONS,
    "rating_rows": RATING_ROWS,
    "feature_points": FEATURE_POINTS,
    "seed_centers": SEED_CENTERS,
    "image_patches": IMAGE_PATCHES,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
