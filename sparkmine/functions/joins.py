"""Self-joins whose output is skewed.

Pairing rows that share a key yields ``a * b`` rows for a key held by ``a`` rows on
one side and ``b`` on the other. Adaptive skew handling looks at the join's input
sizes, which stay small, so it cannot see this. Here each side's rows of a key are
first cut into pieces of bounded size; then every piece of the one side meets every
piece of the other once, wherever Spark puts that meeting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one key in a piece, about; a key with fewer rows is a single piece.
PIECE_ROWS = 256


def _pieces(rows: DataFrame, key: str, hot: DataFrame, own: str, other: str) -> DataFrame:
    """``rows`` with the number of their piece, one copy for each piece that the key
    has on the other side."""
    numbered = rows.join(hot, key, "left")
    number = F.pmod(F.xxhash64(*(name for name in rows.columns if name != key)), F.coalesce(f"_n{own}", F.lit(1)))
    meets = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(f"_n{other}", F.lit(1)) - 1))
    return numbered.select(*rows.columns, number.alias(own), meets.alias(other))


def cut_sides(left: DataFrame, right: DataFrame, key: str, piece: int = PIECE_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both sides in pieces: their rows with ``_a`` and ``_b``, the numbers of the left
    and the right piece that are to meet.

    A side is copied once for each piece of the other side, so a few rows on the left
    leave a hot key on the right uncopied.
    """
    sizes = [side.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(piece)).alias(name)) for side, name in ((left, "_n_a"), (right, "_n_b"))]
    # Only keys with more than one piece need a row here.
    hot = sizes[0].join(sizes[1], key).where("_n_a > 1 or _n_b > 1")
    return _pieces(left, key, hot, "_a", "_b"), _pieces(right, key, hot, "_b", "_a")


def paired_rows(left: DataFrame, right: DataFrame, key: str, piece: int = PIECE_ROWS) -> DataFrame:
    """Equi-join ``left`` and ``right`` on ``key`` by pieces. Rows of one side and key
    should differ, as equal ones stay in one piece."""
    pieces_a, pieces_b = cut_sides(left, right, key, piece)
    # The inputs are small next to the pairs they produce, so adaptive
    # execution would merge their shuffle into a few partitions; an explicit
    # partition count keeps the pair work spread over the cluster.
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    meeting = [key, "_a", "_b"]
    return pieces_a.repartition(parts, *meeting).join(pieces_b.repartition(parts, *meeting), meeting).drop("_a", "_b")
