"""A compressed full-text index with backward search over a wavelet matrix, on whole arrays."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Rank queries on a sequence of integers: one bit row for each bit of the largest value."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit) & 1
            self._levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), int((ones == 0).sum())))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def ranks(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the end that belongs to it."""
        start, end = np.zeros_like(ends), ends.copy()
        for bit, ones, zeros in self._levels:
            one = ((symbols >> bit) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class BlockIndex:
    """An index of passages that are two blocks long, each block of words being one symbol.

    A pattern is searched backwards: its second block gives an interval of sorted
    suffixes, which the ranks of its first block narrow to those of the whole
    pattern. Each passage has an owner; least_owners finds the smallest one.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray, owners: np.ndarray):
        self._names = np.unique(np.concatenate([first, second]))
        first, second = np.searchsorted(self._names, first), np.searchsorted(self._names, second)
        by_second = np.argsort(second, kind="stable")
        self._seconds = second[by_second]
        self._before = WaveletMatrix(first[by_second])  # the symbol in front of each suffix that starts with a second block
        by_first = by_second[np.argsort(first[by_second], kind="stable")]
        self._firsts = first[by_first]
        new = (np.diff(self._firsts) != 0) | (np.diff(second[by_first]) != 0)
        self._groups = np.concatenate([[0], np.flatnonzero(new) + 1])
        self._least = np.minimum.reduceat(owners[by_first], self._groups)

    def least_owners(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The smallest owner of each pattern; the patterns have to occur in the index."""
        first, second = np.searchsorted(self._names, first), np.searchsorted(self._names, second)
        low = np.searchsorted(self._seconds, second, side="left")
        at = np.searchsorted(self._firsts, first, side="left") + self._before.ranks(first, low)
        return self._least[np.searchsorted(self._groups, at, side="right") - 1]
