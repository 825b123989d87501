"""A map of 64-bit hashes that tasks use to pass by what cannot match.

It may say yes to a hash that is not in it, never no to one that is, so filtering
by it loses nothing. Its size follows the number of hashes up to a limit; beyond that
it lets more through, and what the map filters is compared in full anyway.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits for each hash, and binary lengths of the smallest and the largest map (32 MB).
BITS_PER_HASH = 16
SMALLEST, LARGEST = 16, 28


class HashMap:
    def __init__(self, hashes: DataFrame, column: str):
        """The map of the values of ``column`` (long), which tasks share."""
        self._mask = (1 << min(max((hashes.count() * BITS_PER_HASH).bit_length(), SMALLEST), LARGEST)) - 1
        low = F.col(column).bitwiseAND(F.lit(self._mask))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), low.bitwiseAND(F.lit(63)).cast("int"))
        # As Arrow columns: a sixty-fourth of the bits as rows at most.
        found = hashes.groupBy(F.shiftright(low, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        bits = np.zeros((self._mask >> 6) + 1, dtype=np.uint64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        self._bits = hashes.sparkSession.sparkContext.broadcast(bits)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each of ``hashes`` (uint64) may be in the map."""
        low = hashes & np.uint64(self._mask)
        return self._bits.value[low >> np.uint64(6)] >> (low & np.uint64(63)) & np.uint64(1) > 0
