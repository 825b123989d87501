"""Ranking helpers: top-n per group and overall.

Top-n per group is ``row_number`` over a window with a filter on the rank;
Spark turns this into a ``WindowGroupLimit`` that keeps only ``n`` rows per
group on the map side before the shuffle, so a hot group never ships more
than ``n`` rows per partition. The overall top-n is ``orderBy().limit()``,
planned as ``TakeOrderedAndProject`` (per-partition top-n, then a merge of
``n`` rows per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank",
) -> DataFrame:
    """Keep the best ``n`` rows of each group under ``order``, numbered from 1."""
    keys = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str | None = "rank") -> DataFrame:
    """The best ``n`` rows overall, optionally numbered from 1 in a rank column.

    The numbering runs after the limit, over at most ``n`` rows.
    """
    best = df.orderBy(*order).limit(n)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
