"""How jobs pass whole texts to Python tasks, and tables that they write and read
back in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sparkmine.session import checkpoint_root

# Texts differ widely in length, so batches are bounded by bytes and not only by
# rows. A longer text makes a batch of its own.
BATCH_BYTES = "4m"


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType,
) -> DataFrame:
    """``df.mapInArrow`` over batches of bounded size, which is a setting of the
    session and stays set."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(function, schema)


def written(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and return
    the table as read back.

    Later steps start from the files, so a lost executor costs no earlier work.
    Every call takes a folder of its own; nothing is replaced or removed.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
