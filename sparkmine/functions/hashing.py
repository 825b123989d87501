"""Seeded, partitioning-independent pseudo-randomness.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on a
different cluster would choose differently. Hashing the row's own key with a
seed gives the same draw wherever the row is processed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = (1 << 53) - 1


def uniform(seed: int, *keys: Column | str) -> Column:
    """A draw in ``[0, 1)`` determined by ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return h.bitwiseAND(F.lit(_MASK)).cast("double") / float(1 << 53)
