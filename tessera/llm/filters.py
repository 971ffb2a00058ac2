"""A filter of fixed size that tells tasks which hashes may be of interest."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter has a bit for each value of so many leading bits of a hash: 16 MB, however many hashes there are.
LEADING_BITS = 27


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """The filter of a table with one column of 64-bit hashes, as 64-bit words.

    Executors combine the bits, so that at most the filter itself reaches the driver. What it
    lets through must still be compared: other hashes may share their leading bits.
    """
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - LEADING_BITS)
    parts = (
        hashes.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros((1 << LEADING_BITS) // 64, np.int64)
    bits[parts["word"].to_numpy()] = parts["bits"].to_numpy()
    return bits.view(np.uint64)


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each unsigned hash, 1 if the filter lets it through, else 0."""
    slot = hashes >> np.uint64(64 - LEADING_BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)
