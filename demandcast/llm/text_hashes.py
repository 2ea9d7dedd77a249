"""Hashes of all words of many texts at once, on the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BYTES_PER_STEP = 2_000_000

_white = np.zeros(256, bool)
_white[[9, 10, 11, 12, 13, 32]] = True
_lower = np.arange(1, 257, dtype=np.uint64)
_lower[65:91] += 32


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, kept for the longest step so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            cls.up, cls.down = powers(BASE, n), powers(pow(BASE, -1, 2**64), n)
        return cls.up[:n], cls.down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_steps(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row borders) of groups of whole texts of about two megabytes; NULL counts as empty."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + BYTES_PER_STEP, "right")) - 1
        end = min(max(end, at + 1), len(column))
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def word_hashes(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z taken as a-z, and the first word of each text (with a closing entry)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(borders), np.int64)
    up, down = _Powers.of(len(data))
    solid = ~_white[data]
    apart = np.zeros(len(data) + 1, bool)
    apart[borders] = True
    starts = np.flatnonzero(solid & (apart[:-1] | np.r_[True, ~solid[:-1]]))
    ends = np.flatnonzero(solid & (apart[1:] | np.r_[~solid[1:], True])) + 1
    sums = np.r_[np.uint64(0), np.cumsum(_lower[data] * up)]
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, borders)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``words``-word shingles of each text.

    A text with fewer words is one shingle, one without words has none.
    """
    for _, data, borders in text_steps(column):
        hashes, first = word_hashes(data, borders)
        n = max(0, len(hashes) - words + 1)
        joined = np.zeros(n, np.uint64)
        for i in range(words):
            joined = joined * np.uint64(BASE) + hashes[i : i + n]
        joined = mixed(joined)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                yield np.unique(joined[a : b - words + 1])
            elif b > a:
                few = np.uint64(b - a)
                for h in hashes[a:b]:
                    few = np.uint64((int(few) * BASE + int(h)) & (2**64 - 1))
                yield mixed(np.array([few]))
            else:
                yield np.zeros(0, np.uint64)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    starts = np.arange(len(data) - size + 1)
    return stretch_hashes(data, starts, starts + size)


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each stretch."""
    up, down = _Powers.of(len(data))
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * up)]
    return mixed((sums[ends] - sums[starts]) * down[starts])
