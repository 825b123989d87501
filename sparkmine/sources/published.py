"""Results that are replaced or extended in one step.

Every version is written to a new folder. Only when it is complete does a row in a
small log make it known, so readers see either the former state or the new one, and a
failed run leaves no trace but an unlisted folder. Nothing is overwritten or removed.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

_LOG = "name string, number bigint, folder string"


def publications(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of the latest version of each name below ``path``."""
    try:
        # One row for each publication.
        rows = spark.read.schema(_LOG).parquet(f"{path}/log").orderBy("number").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {row["name"]: f"{path}/{row['folder']}" for row in rows}


def publish(df: DataFrame, path: str, name: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the latest version of ``name`` and return its folder. One
    writer at a time may publish a name."""
    folder = f"{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).format(fmt).save(f"{path}/{folder}")
    listed = df.sparkSession.createDataFrame([(name, time.time_ns(), folder)], _LOG)
    listed.coalesce(1).write.mode("append").parquet(f"{path}/log")
    return f"{path}/{folder}"
