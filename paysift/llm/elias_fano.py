"""Elias-Fano sequences: rising integers in a little over ``log2(universe / n) + 2`` bits each.

The low bits of every value are packed one after the other. The high bits stand in
a bit string that has a one for each value and a zero wherever the high part grows
by one. All operations work on whole arrays. The three arrays can be written to a
file and mapped into memory again.
"""

from __future__ import annotations

import numpy as np

U = np.uint64


def packed(values: np.ndarray, width: int) -> np.ndarray:
    """``values`` of ``width`` bits each, one after the other in words of 64 bits."""
    words = np.zeros(len(values) * width // 64 + 2, U)
    if width:
        bit = np.arange(len(values), dtype=np.int64) * width
        at, shift = bit >> 6, (bit & 63).astype(U)
        np.bitwise_or.at(words, at, values << shift)
        np.bitwise_or.at(words, at + 1, (values >> U(1)) >> (U(63) - shift))
    return words


def nth_one(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the ``n``-th one (from 0) within each word."""
    n, place, words = n.astype(np.int64), np.zeros(len(n), np.int64), words.copy()
    for half in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(words & U((1 << half) - 1)).astype(np.int64)
        beyond = n >= ones
        n -= np.where(beyond, ones, 0)
        place += np.where(beyond, half, 0)
        words = np.where(beyond, words >> U(half), words)
    return place


class EliasFano:
    """A rising sequence of integers below 2**63."""

    def __init__(self, low: np.ndarray, high: np.ndarray, width: int, n: int):
        self.low, self.high, self.width, self.n = low, high, width, n
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        self.zeros = 64 * np.arange(len(high) + 1, dtype=np.int64) - self.ones

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(U)
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        ones = (values >> U(width)).astype(np.int64) + np.arange(n)
        high = np.zeros((int(ones[-1]) if n else 0) // 64 + 2, U)
        np.bitwise_or.at(high, ones >> 6, U(1) << (ones & 63).astype(U))
        return cls(packed(values & U((1 << width) - 1), width), high, width, n)

    def lows(self, index: np.ndarray) -> np.ndarray:
        bit = index * self.width
        at, shift = bit >> 6, (bit & 63).astype(U)
        return ((self.low[at] >> shift) | ((self.low[at + 1] << U(1)) << (U(63) - shift))) & U((1 << self.width) - 1)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``."""
        word = np.searchsorted(self.ones, index, "right") - 1
        high = 64 * word + nth_one(self.high[word], index - self.ones[word]) - index
        return ((high.astype(U) << U(self.width)) | self.lows(index)).astype(np.int64)

    def below(self, high: np.ndarray) -> np.ndarray:
        """How many values have a high part under ``high``: the ones before the zero that begins it."""
        found = np.full(len(high), self.n, np.int64)
        found[high == 0] = 0
        inner = np.flatnonzero((high > 0) & (high <= self.zeros[-1]))
        zero = high[inner] - 1
        word = np.searchsorted(self.zeros, zero, "right") - 1
        found[inner] = np.minimum(self.n, 64 * word + nth_one(~self.high[word], zero - self.zeros[word]) - zero)
        return found

    def find(self, values: np.ndarray, start: np.ndarray | int = 0, stop: np.ndarray | None = None) -> np.ndarray:
        """Index of each of ``values`` between ``start`` and ``stop``, or -1.

        Only values with the same high part are in question, one or two on average.
        Halving finds the successor among them by the low bits.
        """
        high = values >> self.width
        at = np.maximum(self.below(high), start)
        end = self.below(high + 1) if stop is None else np.minimum(self.below(high + 1), stop)
        low = values.astype(U) & U((1 << self.width) - 1)
        last, open_ = end.copy(), np.flatnonzero(at < end)
        while len(open_):
            middle = (at[open_] + last[open_]) >> 1
            smaller = self.lows(middle) < low[open_]
            at[open_[smaller]] = middle[smaller] + 1
            last[open_[~smaller]] = middle[~smaller]
            open_ = open_[at[open_] < last[open_]]
        found = np.flatnonzero(at < end)
        found = found[self.lows(at[found]) == low[found]]
        index = np.full(len(values), -1, np.int64)
        index[found] = at[found]
        return index
