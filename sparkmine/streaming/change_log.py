"""Counts kept as a log of numbered changes.

Writing a change stores only its own rows. Reading combines the latest merged state
with the changes after it, so its cost follows what was written since the last merge
and not all that was ever written. A change that is written again under its number
replaces the former one. Nothing is overwritten: every write takes a new folder and
becomes visible once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.sources.published import publications, publish

# Changes between two merges.
MERGE_EVERY = 16


class ChangeLog:
    """``value`` (a count) by ``keys`` in the folder ``path``, for one writer at a time.

    With ``totals`` a change holds the new counts of its keys, otherwise what is to be
    added to them. Changes are numbered from 0 and written in order.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], value: str, totals: bool):
        self._spark, self._path, self._keys, self._value = spark, path, keys, value
        self._combined = (F.max_by(value, "_number") if totals else F.sum(value)).alias(value)

    def _folders(self, upto: int | None, merged_before: int | None = None) -> list[str]:
        """What holds the counts after change ``upto``, or after the last change."""
        merged = {int(name): folder for name, folder in publications(self._spark, f"{self._path}/merged").items()}
        usable = [at for at in merged if (upto is None or at <= upto) and (merged_before is None or at < merged_before)]
        last = max(usable, default=-1)
        changes = publications(self._spark, self._changes_after(last))
        return [merged[at] for at in usable if at == last] + [
            folder for number, folder in changes.items() if upto is None or int(number) <= upto
        ]

    def _changes_after(self, merged: int) -> str:
        return f"{self._path}/changes-from-{merged + 1}"

    def write(self, changes: DataFrame, number: int) -> None:
        """Store change ``number``."""
        merged = publications(self._spark, f"{self._path}/merged")
        last = max((int(name) for name in merged if int(name) < number), default=-1)
        publish(changes.withColumn("_number", F.lit(number).cast("long")), self._changes_after(last), str(number))

    def merge(self, number: int) -> None:
        """Store the counts after change ``number``, so that readers need no earlier one."""
        counts = self._counts(self._folders(number, merged_before=number))
        if counts is not None:
            publish(counts.withColumn("_number", F.lit(number).cast("long")), f"{self._path}/merged", str(number))

    def _counts(self, folders: list[str]) -> DataFrame | None:
        return self._spark.read.parquet(*folders).groupBy(*self._keys).agg(self._combined) if folders else None

    def read(self, upto: int | None = None) -> DataFrame | None:
        """The counts after change ``upto`` or the last one; ``None`` if there is no change."""
        return self._counts(self._folders(upto))
