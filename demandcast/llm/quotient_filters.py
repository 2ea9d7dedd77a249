"""Counting quotient filters: exact counters of packed word sequences in little space.

A sequence of up to three word numbers is permuted into a quotient and a
remainder.  The step can be undone, so counts are exact and the words can be read
back from the filter.  Quotients spread evenly whatever the words are.  Entries
stand in order of quotient and remainder, so a quotient costs only its distance
from the one before, ranges of quotients can be counted apart, and filters of
different texts are merged by range.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from demandcast.llm.text_hashes import mixed

MAX_BITS = 32  # two word numbers fill the remainder


class Filter(NamedTuple):
    """Distinct entries in order, each with its count."""

    quotient: np.ndarray
    rest: np.ndarray
    count: np.ndarray


def permuted(first: np.ndarray, second: np.ndarray, third: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotient and remainder of sequences of numbers below ``2 ** bits``."""
    rest = second.astype(np.uint64) << np.uint64(bits) | third.astype(np.uint64)
    return first.astype(np.uint64) ^ mixed(rest) >> np.uint64(64 - bits), rest


def restored(quotient: np.ndarray, rest: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers that :func:`permuted` was given."""
    low = np.uint64((1 << bits) - 1)
    return quotient ^ mixed(rest) >> np.uint64(64 - bits), rest >> np.uint64(bits), rest & low


def counted(quotient: np.ndarray, rest: np.ndarray, bits: int, count: np.ndarray | None = None) -> Filter:
    """The filter of all given entries; equal ones add up."""
    if count is None and 3 * bits <= 64:  # both parts fit one number, which sorts fastest
        width = np.uint64(2 * bits)
        both = np.sort(quotient << width | rest)
        quotient, rest = both >> width, both & np.uint64((1 << 2 * bits) - 1)
    else:
        order = np.argsort(quotient << np.uint64(2 * bits) | rest) if 3 * bits <= 64 else np.lexsort((rest, quotient))
        quotient, rest = quotient[order], rest[order]
        count = count[order] if count is not None else None
    new = np.flatnonzero(np.r_[True, (quotient[1:] != quotient[:-1]) | (rest[1:] != rest[:-1])][: len(rest)])
    total = np.diff(np.r_[new, len(rest)]) if count is None else np.add.reduceat(count, new) if len(new) else count
    return Filter(quotient[new], rest[new], total.astype(np.uint64))


def _narrow(values: np.ndarray) -> bytes:
    """Little-endian numbers in as few bytes each as the largest needs."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _wide(data: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    if n:
        out[:, : len(data) // n] = np.frombuffer(data, np.uint8).reshape(n, -1)
    return out.view("<u8").reshape(n)


def packed(part: Filter) -> tuple[int, bytes, bytes, bytes]:
    """Number of entries, distances of quotients, remainders and counts."""
    steps = np.diff(part.quotient, prepend=np.uint64(0))
    return len(part.rest), _narrow(steps), _narrow(part.rest), _narrow(part.count)


def unpacked(n: int, steps: bytes, rest: bytes, count: bytes) -> Filter:
    return Filter(np.cumsum(_wide(steps, n), dtype=np.uint64), _wide(rest, n), _wide(count, n))


def merged(filters: list[Filter], bits: int) -> Filter:
    quotient, rest, count = (np.concatenate(x) for x in zip(*filters))
    return counted(quotient, rest, bits, count)
