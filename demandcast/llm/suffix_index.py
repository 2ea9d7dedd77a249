"""Suffix array of a word sequence with searches for many strings at once."""

from __future__ import annotations

import numpy as np


class SuffixIndex:
    """Suffixes of ``text`` in order, and their ranks by the first 1, 2, 4, ... words.

    The last word of ``text`` must occur only once.  Prefix doubling sorts anew
    only suffixes that still tie.  ``ranks[k][i]`` is the place of the first
    suffix with the same ``2 ** k`` words as suffix ``i``, so those words are
    shared by the suffixes from there on.
    """

    def __init__(self, text: np.ndarray):
        n = len(text)
        self.order = np.argsort(text, kind="stable")
        rank = np.empty(n, np.int64)
        rank[self.order] = _group_starts(text[self.order], np.arange(n))
        self.ranks = [rank]
        while len(tied := np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)):
            key = rank[tied] * n + rank[tied + (1 << len(self.ranks) - 1)]
            by = np.argsort(key)
            key, tied = key[by], tied[by]
            inside = np.arange(len(tied))
            place = rank[tied] + inside - _group_starts(rank[tied], inside)
            self.order[place] = tied
            rank = rank.copy()
            rank[tied] = _group_starts(key, place)
            self.ranks.append(rank)

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            total += (self.ranks[k][a + total] == self.ranks[k][b + total]).astype(np.int64) << k
        return total

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``; ``a`` is smaller than ``b``."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            x, y = a - total - (1 << k), b - total - (1 << k)
            total += ((x >= 0) & (self.ranks[k][np.maximum(x, 0)] == self.ranks[k][np.maximum(y, 0)])).astype(np.int64) << k
        return total


def _group_starts(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each entry the value (rising) at the first entry with the same key."""
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]]
    return values[new][np.cumsum(new) - 1]


class WaveletTree:
    """Finds the next larger value in any range of a permutation, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.levels = []  # bit value, number of entries without that bit before each place
        for bit in reversed(range(max(1, (self.size - 1).bit_length()))):
            low = values >> bit & 1 == 0
            self.levels.append((1 << bit, np.r_[0, np.cumsum(low)].astype(np.int32)))
            values = np.r_[values[low], values[~low]]

    def successor(self, start: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Smallest value that is ``least`` or more at places ``start`` to ``end``; the size where there is none."""
        a, b, smaller = start, end, np.zeros(len(start), np.int64)
        for bit, low in self.levels:
            below, above = low[a], low[b]
            right = (least & bit) > 0
            smaller += np.where(right, above - below, 0)
            a = np.where(right, low[-1] + a - below, below)
            b = np.where(right, low[-1] + b - above, above)
        found = (smaller < end - start) & (least < self.size)
        a, b, nth, value = start, end, smaller, np.zeros(len(start), np.int64)
        for bit, low in self.levels:
            below, above = low[a], low[b]
            right = nth >= above - below
            nth = np.where(right, nth - (above - below), nth)
            value += np.where(right, bit, 0)
            a = np.where(right, low[-1] + a - below, below)
            b = np.where(right, low[-1] + b - above, above)
        return np.where(found, value, self.size)
