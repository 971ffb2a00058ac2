"""Reproducible pseudo-random draws that do not depend on partitioning.

``rand(seed)`` changes with the partition layout. Hashing the draw key together
with the identity of the thing drawn for (a cell, a slice, a salt) gives the
same value wherever and however often a row is computed, which also makes
recomputation after a lost executor produce identical output.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)
#: Steps of a shuffle; each exchanges half of all places at random.
SHUFFLE_STEPS = 32


def uniform01(*parts: Column) -> Column:
    """A double uniform in ``[0, 1)`` determined only by ``parts``."""
    h = F.xxhash64(*parts)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def nonzero_uniform(low: Column, high: Column, *parts: Column) -> Column:
    """A value uniform in ``[low, high)`` that is never exactly zero.

    A zero draw is drawn again with another salt; after three zero draws (which
    needs a range touching zero and a probability near 2^-150) the midpoint or
    ``high`` stands in.
    """
    span = high - low

    def draw(salt: str) -> Column:
        v = low + uniform01(F.lit(salt), *parts) * span
        return F.when(v >= high, low).otherwise(v)

    first, second, third = draw("v1"), draw("v2"), draw("v3")
    mid = low + span / 2
    return (
        F.when(first != 0, first)
        .when(second != 0, second)
        .when(third != 0, third)
        .when(mid != 0, mid)
        .otherwise(low + span * 0.75)
    )


def _mixed(bits: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers with their bits mixed well (the SplitMix64 finaliser)."""
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> np.uint64(31))


def shuffled_places(place: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where each place of ``0 .. size - 1`` goes in the random order that ``key`` fixes.

    A swap-or-not shuffle: every step pairs up all places and a random bit says whether a
    pair changes places. It is one-to-one for any size and needs no memory.
    """
    for step in range(SHUFFLE_STEPS):
        step_key = _mixed(key.astype(np.uint64) + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        partner = ((step_key >> np.uint64(1)).astype(np.int64) % size - place) % size
        swap = _mixed(np.maximum(place, partner).astype(np.uint64) ^ step_key) >> np.uint64(63)
        place = np.where(swap == 1, partner, place)
    return place


def shuffled(place: Column, size: Column, key: Column) -> Column:
    """:func:`shuffled_places` of columns; all three are whole numbers, and ``size`` is at least 1."""

    def places(place: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(shuffled_places(place.to_numpy(), size.to_numpy(), key.to_numpy()))

    return F.pandas_udf(places, "bigint")(*[c.cast("bigint") for c in (place, size, key)])


def hashed(key: int, *parts: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes of whole numbers under a key: one for each place of the arrays."""
    bits = np.full(len(parts[0]), key % 2**64, np.uint64)
    for part in parts:
        bits = _mixed((bits + np.uint64(0x9E3779B97F4A7C15)) ^ _mixed(part.astype(np.uint64)))
    return bits


def nonzero_values(low: float, high: float, bits: np.ndarray) -> np.ndarray:
    """A value in ``[low, high)`` for each hash, uniform but never zero.

    A draw of exactly zero is drawn again; where the range holds next to nothing but zero,
    that ends after some tries with ``low``, or the number after it if that is zero too.
    """
    values = np.zeros(len(bits))
    for _ in range(8):
        again = values == 0
        if not again.any():
            return values
        share = (bits[again] >> np.uint64(11)).astype(float) / _TWO_POW_53
        drawn = low * (1 - share) + high * share
        values[again] = np.where(drawn >= high, low, drawn)
        bits = _mixed(bits + np.uint64(1))
    return np.where(values == 0, low or np.nextafter(0.0, high), values)
