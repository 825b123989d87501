"""Running counts maintained by Structured Streaming.

A stream of arriving files (browsing rows or text lines) is read with a
declared schema and counted with Spark's stateful aggregation in ``update``
mode. ``foreachBatch`` writes every micro-batch's changed counts to a change log
(:mod:`sparkmine.streaming.change_log`), which is merged now and then while the
stream runs. A batch replayed after a failure replaces its former change instead of
adding to it, and the checkpoint (offsets and state) lets a restarted query resume
after the last committed batch.

Browsing rows are de-duplicated by ``session_id`` in the state store before
counting, so a repeated delivery adds nothing however late it arrives. There
is deliberately no watermark: late rows must still be counted, so the state
keeps every seen session id and every key's running count. That state grows
with the data, so every new stream keeps it in the RocksDB state store, on disk
and checkpointed incrementally, rather than on the heap, whatever the session's
own setting. A restarted stream keeps the store that it began with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmine.functions.dates import utc_date
from sparkmine.functions.text import words
from sparkmine.session import DEFAULT_CONF
from sparkmine.sources.parsers import basket_items
from sparkmine.sources.tables import BOOK_LINES, BROWSE_SESSIONS
from sparkmine.streaming.change_log import MERGE_EVERY, ChangeLog

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _log(spark: SparkSession, table_dir: str, keys: list[str], value: str) -> ChangeLog:
    return ChangeLog(spark, table_dir, keys, value, totals=True)


def current_counts(spark: SparkSession, table_dir: str, keys: list[str], value: str) -> DataFrame:
    """The stored counts: for each key, the value written by its latest batch."""
    counts = _log(spark, table_dir, keys, value).read()
    if counts is None:
        raise ValueError(f"no batch was written to {table_dir} yet")
    return counts


def _start(
    counts: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool, merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    *keys, value = counts.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        log = _log(batch.sparkSession, table_dir, keys, value)
        log.write(batch, batch_id)
        if (batch_id + 1) % merge_every == 0:
            log.merge(batch_id)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A stream takes the settings that its session has when it starts.
    conf = counts.sparkSession.conf
    former = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:
        return writer.start()
    finally:
        if former is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, former)


def _sessions(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    rows = (
        spark.readStream.schema(BROWSE_SESSIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )
    return rows.dropDuplicates(["session_id"])


def start_item_support(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    files_per_batch: int = 1, available_now: bool = True, merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Keep ``(item, support)`` current over browsing rows arriving in
    ``source_dir``; each session counts once."""
    items = _sessions(spark, source_dir, files_per_batch).select(F.explode(basket_items(F.col("items"))).alias("item"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    return _start(counts, table_dir, checkpoint_dir, available_now, merge_every)


def start_daily_item_support(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    files_per_batch: int = 1, available_now: bool = True, merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Keep ``(day, item, support)`` current by the UTC day a session started;
    a late row updates its start day."""
    items = _sessions(spark, source_dir, files_per_batch).select(
        utc_date("started_at").alias("day"), F.explode(basket_items(F.col("items"))).alias("item"),
    )
    counts = items.groupBy("day", "item").agg(F.count(F.lit(1)).alias("support"))
    return _start(counts, table_dir, checkpoint_dir, available_now, merge_every)


def start_word_count(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
    files_per_batch: int = 1, available_now: bool = True, merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Keep lower-cased ``(word, n)`` current over text lines arriving in
    ``source_dir``."""
    lines = spark.readStream.schema(BOOK_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    tokens = lines.select(F.explode(words(F.col("text"))).alias("word"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, table_dir, checkpoint_dir, available_now, merge_every)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has consumed everything, then
    stop it; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
