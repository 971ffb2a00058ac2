"""Counting quotient filters: compact, lossless counters of packed numbers.

An n-gram of word ids is packed into one or more unsigned numbers. An invertible permutation
spreads the first of them evenly over its range. Its leading bits, the quotient, are stored
only as the number of entries that share them; what remains is stored in full, so that
every n-gram can be read back exactly. Entries are in ascending order, and filters that
cover the same range are merged by merging their entries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: An odd multiplier is invertible modulo any power of two.
ODD = 0x9E3779B97F4A7C15


class Packing(NamedTuple):
    """How ``length`` word ids of ``id_bits`` each are laid out in unsigned 64-bit columns."""

    length: int
    id_bits: int

    @property
    def per_column(self) -> int:
        return 64 // self.id_bits

    @property
    def widths(self) -> list[int]:
        """Bits used in each column."""
        full, rest = divmod(self.length, self.per_column)
        return [self.per_column * self.id_bits] * full + [rest * self.id_bits] * (rest > 0)

    def pack(self, ids: list[np.ndarray]) -> list[np.ndarray]:
        """Columns of n-grams whose k-th words are in ``ids[k]``, permuted."""
        columns = []
        for start in range(0, self.length, self.per_column):
            column = np.zeros(len(ids[0]), np.uint64)
            for words in ids[start : start + self.per_column]:
                column = column << np.uint64(self.id_bits) | words.astype(np.uint64)
            columns.append(column)
        return self._permuted(columns)

    def unpack(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """The word ids that :meth:`pack` was given."""
        ids = []
        for column, width in zip(self._restored(columns), self.widths, strict=True):
            for shift in range(width - self.id_bits, -1, -self.id_bits):
                ids.append(column >> np.uint64(shift) & np.uint64((1 << self.id_bits) - 1))
        return ids

    def _others(self, columns: list[np.ndarray]) -> np.ndarray | np.uint64:
        """Bits of all further columns, which move the first one about."""
        mixed = np.uint64(0)
        for column in columns[1:]:
            mixed = (mixed ^ column) * np.uint64(ODD)
            mixed ^= mixed >> np.uint64(32)
        return mixed & np.uint64((1 << self.widths[0]) - 1)

    def _permuted(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        width = self.widths[0]
        mask, half = np.uint64((1 << width) - 1), np.uint64(width // 2 + width % 2)
        first = columns[0] ^ self._others(columns)
        for _ in range(2):
            first = first * np.uint64(ODD) & mask
            first ^= first >> half
        return [first, *columns[1:]]

    def _restored(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        width = self.widths[0]
        mask, half = np.uint64((1 << width) - 1), np.uint64(width // 2 + width % 2)
        inverse = np.uint64(pow(ODD, -1, 1 << 64))
        first = columns[0]
        for _ in range(2):
            first = first ^ first >> half
            first = first * inverse & mask
        return [first ^ self._others(columns), *columns[1:]]


def ascending(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts all entries, and where in it each distinct entry starts."""
    order = np.argsort(columns[0], kind="stable") if len(columns) == 1 else np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.logical_or.reduce([np.diff(column[order]) != 0 for column in columns])
    return order, np.flatnonzero(new)


def _narrow(values: np.ndarray, bits: int) -> bytes:
    """The low ``bits`` of every value, in whole bytes."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def _widened(data: bytes, bits: int, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    wide[:, : -(-bits // 8)] = np.frombuffer(data, np.uint8).reshape(n, -(-bits // 8))
    return wide.view("<u8").ravel()


class Filter(NamedTuple):
    """Entries whose first column starts with the same ``range_bits`` bits.

    ``runs`` has the number of entries for each quotient, ``remainders`` what is left of
    every entry, ``counts`` a byte for each count, and ``large`` the counts from 255 on.
    """

    runs: bytes
    remainders: bytes
    counts: bytes
    large: bytes

    @staticmethod
    def build(packing: Packing, range_bits: int, columns: list[np.ndarray], counts: np.ndarray) -> Filter:
        """A filter of distinct ascending entries."""
        free = packing.widths[0] - range_bits
        # About eight entries share a quotient, so that runs take little room.
        quotient_bits = min(free, max(0, len(counts).bit_length() - 4))
        left = free - quotient_bits
        quotients = columns[0] >> np.uint64(left) & np.uint64((1 << quotient_bits) - 1)
        runs = np.bincount(quotients.astype(np.int64), minlength=1 << quotient_bits).astype("<u4")
        first = _narrow(columns[0] & np.uint64((1 << left) - 1), left)
        others = [_narrow(column, width) for column, width in zip(columns[1:], packing.widths[1:], strict=True)]
        large = counts[counts >= 255].astype("<u8")
        return Filter(runs.tobytes(), b"".join([first, *others]), np.minimum(counts, 255).astype(np.uint8).tobytes(), large.tobytes())

    def entries(self, packing: Packing, range_bits: int, number: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Columns and counts of all entries of the filter that covers range ``number``."""
        runs = np.frombuffer(self.runs, "<u4")
        n, quotient_bits = len(self.counts), len(runs).bit_length() - 1
        left = packing.widths[0] - range_bits - quotient_bits
        columns, at = [], 0
        for width in [left, *packing.widths[1:]]:
            size = n * -(-width // 8)
            columns.append(_widened(self.remainders[at : at + size], width, n))
            at += size
        quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs) | np.uint64(number << quotient_bits)
        columns[0] |= quotients << np.uint64(left) if left < 64 else np.uint64(0)
        counts = np.frombuffer(self.counts, np.uint8).astype(np.int64)
        counts[counts == 255] = np.frombuffer(self.large, "<u8").astype(np.int64)
        return columns, counts
