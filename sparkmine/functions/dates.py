"""Calendar days in UTC, whatever the session's time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_SECONDS = 86_400
_EPOCH = datetime.date(1970, 1, 1)


def utc_date(timestamp: str) -> Column:
    """The UTC date of the timestamp column ``timestamp``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(timestamp)) / _DAY_SECONDS).cast("int"))


def within_utc_day(timestamp: str, day: datetime.date) -> Column:
    """Whether the column lies in ``day``, as a range that file statistics can
    be compared with."""
    start = (day - _EPOCH).days * _DAY_SECONDS
    return (F.col(timestamp) >= F.timestamp_seconds(F.lit(start))) & (F.col(timestamp) < F.timestamp_seconds(F.lit(start + _DAY_SECONDS)))
