"""Finds stretches of text that repeat the same words over and over, and cuts them short.

A run is a stretch of words with period ``q`` that no neighbour continues.  It
holds an aligned block of 8, 16, 32, ... words, not longer than ``q`` from the
second size on, which comes again ``q`` words later.  The places of a block are a
range of the suffix array, where a wavelet tree finds the next ones inside a
window as long as the block.  Three or more places there form a progression; then
the block itself is periodic, and the borders of the two periodic stretches around
it leave only two distances to try.  All blocks of a few megabytes of text are
looked up together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.suffix_index import SuffixIndex, WaveletTree
from demandcast.llm.text_hashes import mixed, text_steps
from demandcast.llm.word_codes import coded_words

BLOCK = 8
MIN_WORDS = 3 * BLOCK
MIN_TIMES = 3

_white = np.zeros(256, bool)
_white[[*b" \t\n\x0b\x0c\r"]] = True

RUNS = "array<struct<start:long,length:long,period:long>>"
_runs_type = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))


def _with_repeated_block(codes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` texts hold some ``BLOCK`` words twice; all others are free of runs."""
    found = np.zeros(n, bool)
    m = len(codes) - BLOCK + 1
    if m > 0:
        key = text[:m].astype(np.uint64) + np.uint64(1)
        for i in range(BLOCK):
            key = mixed(key) + codes[i : i + m].astype(np.uint64)
        at = np.flatnonzero(text[:m] == text[BLOCK - 1 :])
        at = at[np.argsort(key[at])]
        found[text[at[1:][key[at[1:]] == key[at[:-1]]]]] = True
    return found


def _candidates(index: SuffixIndex, tree: WaveletTree, inner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances at which some block comes again; ``inner`` numbers the words of each text."""
    for k in range(BLOCK.bit_length() - 1, len(index.ranks)):
        size, rank = 1 << k, index.ranks[k]
        times = np.bincount(rank, minlength=len(rank))
        at = np.flatnonzero((inner % size == 0) & (times[rank] > 1))
        start = rank[at]
        end = start + times[start]
        for low in (1, size + 1) if size == BLOCK else (size + 1,):
            last = np.minimum(at + low + size, len(rank)) - 1
            first = tree.successor(start, end, at + low)
            second = np.where(first <= last, tree.successor(start, end, first + 1), len(rank))
            third = np.where(second <= last, tree.successor(start, end, second + 1), len(rank))
            yield at[first <= last], (first - at)[first <= last]
            yield at[second <= last], (second - at)[second <= last]
            chain = third <= last
            here, there, step = at[chain], first[chain], (second - first)[chain]
            yield here, step
            yield here, there - index.common_before(there, there + step) - here + index.common_before(here, here + step)
            yield here, there + index.common_after(there, there + step) - here - index.common_after(here, here + step)


def runs_of(words: np.ndarray, inner: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """(start, length, period) of all runs in ``words``, in order.

    ``words`` may hold many texts, each closed by a number of its own; ``inner``
    counts from 0 in each.
    """
    index = SuffixIndex(words)
    tree = WaveletTree(index.order)
    at, period = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *_candidates(index, tree, inner)))
    fits = (period > 0) & (at + period < len(words))
    at, period = np.unique(np.c_[at[fits], period[fits]], axis=0).T
    start = at - index.common_before(at, at + period)
    length = at + period + index.common_after(at, at + period) - start
    long = length >= np.maximum(min_words, MIN_TIMES * period)
    found = np.c_[start, length, period][long]
    found = found[np.lexsort(found.T[::-1])]
    # A multiple of the period covers the same words; the smallest comes first.
    return found[np.r_[True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1)][: len(found)]]


def _step_runs(data: np.ndarray, borders: np.ndarray) -> dict[int, np.ndarray]:
    """Runs of each text that has any."""
    codes, _, starts = coded_words(data, borders, _white)
    text = np.searchsorted(borders, starts, "right") - 1
    wanted = _with_repeated_block(codes, text, len(borders) - 1)
    chosen = np.flatnonzero(wanted)
    if not len(chosen):
        return {}
    kept = wanted[text]
    sizes = np.bincount(text, minlength=len(borders) - 1)[chosen]
    ends = np.cumsum(sizes)
    words = np.insert(codes[kept].astype(np.int64) + len(chosen), ends, np.arange(len(chosen)))
    firsts = np.r_[0, ends + np.arange(1, len(chosen) + 1)]
    inner = np.arange(len(words)) - np.repeat(firsts[:-1], sizes + 1)
    found = runs_of(words, inner)
    owner = np.searchsorted(firsts, found[:, 0], "right") - 1
    found[:, 0] -= firsts[owner]
    return {int(chosen[o]): found[owner == o] for o in np.unique(owner)}


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with each run in ``text`` cut to its first period, and the ``runs`` found.

    A run is at least 24 words long and at least three times as long as its
    smallest period; ``start`` counts words from 0.  Words are parted by ASCII
    white space and joined again by one space, also in texts without runs.  NULL
    and empty texts become empty.  A column named ``runs`` is replaced, the others
    stay; repeated rows are treated alike, and an empty table gives an empty table.
    """
    docs = docs.drop("runs").withColumn("runs", F.array().cast(RUNS))
    names = docs.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = dict(zip(names, batch.columns))
            for first, data, borders in text_steps(column["text"]):
                runs, texts, raw = _step_runs(data, borders), [], data.tobytes()
                for row, (a, b) in enumerate(zip(borders[:-1].tolist(), borders[1:].tolist())):
                    words = raw[a:b].split()
                    if row in runs:
                        steps = np.zeros(len(words) + 1, np.int64)
                        start, length, period = runs[row].T
                        np.add.at(steps, start + period, 1)
                        np.add.at(steps, start + length, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                    texts.append(b" ".join(words))
                part = {name: values.slice(first, len(texts)) for name, values in column.items()}
                part["text"] = pa.array(texts, pa.binary()).cast(pa.string())
                listed = [[dict(zip(("start", "length", "period"), r)) for r in runs.get(i, np.zeros((0, 3))).tolist()] for i in range(len(texts))]
                part["runs"] = pa.array(listed, _runs_type)
                yield pa.record_batch(list(part.values()), names=names)

    return docs.mapInArrow(search, docs.schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and digests of all runs and of the shortened text."""
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs.select("doc_id", "text")).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
