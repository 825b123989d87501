"""Gapless numbers within classes, without one task per class.

A class may hold any share of the rows, so rows are numbered inside each stored
partition first; a table with one row per partition and class then supplies
where each partition's numbers start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` as files in the shared checkpoint folder, with an unchanging
    partition and row number for each row (``_part``, ``_row``)."""
    checkpoint_root(df.sparkSession)
    return df.withColumns({
        "_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id(),
    }).checkpoint()


def number_within(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each value of ``group``.

    ``rows`` comes from :func:`stored`. A window holds the rows of one
    partition and class, never a whole class.
    """
    counts = rows.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part", group).orderBy("_row")
    numbered = rows.withColumn("_at", F.row_number().over(within) - 1)
    return (
        numbered.join(offsets, ["_part", group])
        .withColumn(name, F.col("_offset") + F.col("_at"))
        .drop("_part", "_row", "_at", "_offset")
    )
