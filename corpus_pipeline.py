"""Prepare a corpus for training: from raw documents to packed token sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.llm.decontamination import drop_benchmark_documents
from sparkmine.llm.language_id import keep_known_languages
from sparkmine.llm.line_dedup import drop_repeated_chunks
from sparkmine.llm.near_duplicates import keep_one_of_each_group
from sparkmine.llm.packing import pack_kept_documents
from sparkmine.llm.storage import written

# Each stage takes (spark, docs, tables_dir) and works on what the one before kept.
STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_chunks),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmarks", drop_benchmark_documents),
    ("packing", pack_kept_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
