"""Item supports and pair counts kept current by merging loads of sessions.

A store folder holds:

- ``loads/``: one row per merged load ``(load_id, seq)``, written last, so a
  load counts as merged only once everything else of it is on disk;
- ``sessions/load_id=…``: the session ids each load added;
- ``support_log`` and ``pair_log``: the counts that each load adds, merged every few
  loads (:mod:`sparkmine.streaming.change_log`). Two codes are counted as often in one
  order as in the other, so only the order ``antecedent <= consequent`` is stored;
  logs that hold both orders are read alike.

Merging a load removes repeated deliveries within it, drops sessions that a
committed load already merged (an anti-join on ``session_id``), counts the
rest, and writes only these counts. Merging a load that is already recorded does
nothing; a load interrupted before its record is written is redone under the same
number, replacing its own partial output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.dates import utc_date, within_utc_day
from sparkmine.operators import baskets as B
from sparkmine.session import stored_once
from sparkmine.sources.parsers import parse_sessions
from sparkmine.streaming.change_log import MERGE_EVERY, ChangeLog

# Of the two orders of a pair, the one that is stored.
ONE_ORDER = "antecedent <= consequent"


class RuleStore:
    """Stored occurrence supports and pair counts of merged sessions."""

    def __init__(self, spark: SparkSession, root: str, merge_every: int = MERGE_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge_every = merge_every
        self._supports = ChangeLog(spark, self._path("support_log"), ["item"], "support", totals=False)
        self._pairs = ChangeLog(spark, self._path("pair_log"), ["antecedent", "consequent"], "pair_count", totals=False)

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _read(self, *parts: str) -> DataFrame | None:
        path = self._path(*parts)
        try:
            return self.spark.read.parquet(path)
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
                return None
            raise

    def loads(self) -> list[tuple[str, int]]:
        """``(load_id, seq)`` of the committed loads, oldest first."""
        table = self._read("loads")
        if table is None:
            return []
        return sorted(((r.load_id, r.seq) for r in table.collect()), key=lambda t: t[1])

    def merge_load(self, load_id: str, rows: DataFrame) -> bool:
        """Merge raw browsing ``rows`` as load ``load_id``; ``False`` if that
        load was merged before."""
        committed = self.loads()
        if any(lid == load_id for lid, _ in committed):
            return False
        seq = len(committed) + 1
        sessions = parse_sessions(rows)
        seen = self._read("sessions")
        if seen is not None and committed:
            done = seen.where(F.col("load_id").isin([lid for lid, _ in committed]))
            sessions = sessions.join(done.select("session_id"), "session_id", "left_anti")
        # Parsed and compared with all earlier sessions once; the ids and both counts follow from that.
        new_baskets = stored_once(sessions.select("session_id", "items"))
        new_baskets.select("session_id").write.mode("overwrite").parquet(self._path("sessions", f"load_id={load_id}"))
        self._supports.write(B.item_support(new_baskets), seq)
        self._pairs.write(B.pair_counts(new_baskets).where(ONE_ORDER), seq)
        record = self.spark.createDataFrame([(load_id, seq)], "load_id string, seq int")
        record.write.mode("append").parquet(self._path("loads"))
        if seq % self.merge_every == 0:
            self._supports.merge(seq)
            self._pairs.merge(seq)
        return True

    def supports(self) -> DataFrame:
        counts = self._supports.read(len(self.loads()))
        return counts if counts is not None else self.spark.createDataFrame([], "item string, support bigint")

    def pair_counts(self) -> DataFrame:
        counts = self._pairs.read(len(self.loads()))
        if counts is None:
            return self.spark.createDataFrame([], "antecedent string, consequent string, pair_count bigint")
        pair = F.struct("antecedent", "consequent")
        turned = F.struct(F.col("consequent").alias("antecedent"), F.col("antecedent").alias("consequent"))
        orders = F.when(F.col("antecedent") == F.col("consequent"), F.array(pair)).otherwise(F.array(pair, turned))
        return counts.where(ONE_ORDER).select(F.explode(orders).alias("_pair"), "pair_count").select("_pair.*", "pair_count")

    def rules(self, threshold: int = B.DEFAULT_THRESHOLD) -> DataFrame:
        """Rule confidence from the stored counts."""
        return B.rules_from_counts(self.pair_counts(), self.supports(), threshold)


def merge_by_load_day(store: RuleStore, rows: DataFrame) -> list[str]:
    """Split raw browsing rows into loads by the UTC date of ``loaded_at`` and
    merge them oldest first; returns the load ids merged now."""
    days = [r.day for r in rows.select(utc_date("loaded_at").alias("day")).distinct().orderBy("day").collect()]
    merged = []
    for day in days:
        load_id = day.isoformat()
        if store.merge_load(load_id, rows.where(within_utc_day("loaded_at", day))):
            merged.append(load_id)
    return merged
