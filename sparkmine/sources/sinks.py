"""Writing results: tables, keyed text lines and run reports."""

from __future__ import annotations

import hashlib
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import output_root

log = logging.getLogger("sparkmine")


def result_path(spark: SparkSession, tables_dir: str, name: str, output_dir: str | None = None) -> str:
    """Folder of the result ``name`` of a job over ``tables_dir``.

    Results of different inputs go to different folders, named after the
    input folder and a digest of its whole path, so that jobs over several
    inputs never replace each other's output.
    """
    whole = os.path.normpath(tables_dir)
    source = f"{os.path.basename(whole) or 'tables'}-{hashlib.sha256(whole.encode()).hexdigest()[:12]}"
    return f"{output_root(spark, output_dir)}/{source}/{name}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a table at ``path``, replacing the previous run's
    table whole, and return the table as read back.

    Returning the written table cuts the lineage: later steps start from the
    files instead of recomputing the plan.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row holding only ``column``; a rerun replaces
    the folder."""
    df.select(F.col(column).cast("string").alias("value")).write.mode("overwrite").text(path)


def write_results(df: DataFrame, path: str, key: str, fmt: str = "text") -> None:
    """Save keyed results.

    ``fmt='text'`` writes ``key<TAB>json-of-the-other-columns`` lines; any other
    format writes the rows as they are.
    """
    if fmt == "text":
        others = [c for c in df.columns if c != key]
        line = F.concat_ws("\t", F.col(key).cast("string"), F.to_json(F.struct(*others)))
        df.select(line.alias("value")).write.mode("overwrite").text(path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def report_counts(spark: SparkSession, name: str, valid: DataFrame, invalid: DataFrame) -> DataFrame:
    """Count valid and quarantined rows of a parse step, log them and return
    them as a one-row table (table, valid, invalid)."""
    n_valid = valid.count()
    n_invalid = invalid.count()
    log.info("%s: %d valid, %d quarantined", name, n_valid, n_invalid)
    return spark.createDataFrame([(name, n_valid, n_invalid)], "table string, valid bigint, invalid bigint")
