"""Finds benchmark questions and answers inside documents.

Items and documents are reduced to lower-case words.  Every ten consecutive
words of an item form a window, and one Aho-Corasick automaton over all windows
reads each text once, however many items there are.  Places found in the reduced
text are mapped back to the original.

The automaton lives in every task, so its size is checked.  Windows beyond
``BLOCK_BYTES`` go to further automata, which read the documents one after
another; no window is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.frames import discard, read_documents, written

WINDOW = 10
# Text and item ids of the windows in one automaton; it takes some ten times as much memory.
BLOCK_BYTES = 10_000_000

# ASCII letters in lower case, digits and all bytes beyond ASCII make words; anything else parts them.
_reduced = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

FOUND = "array<struct<first:int,end:int,start:int,stop:int>>"
_found_type = pa.list_(pa.struct([(x, pa.int32()) for x in ("first", "end", "start", "stop")]))


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """``window`` (its words, each between spaces), their number ``words`` and the ``items`` that hold it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                words = (batch.column(1)[at].as_py() or "").encode("utf-8").translate(_reduced).split()
                found = sorted({b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} - {b""})
                yield pa.record_batch(
                    [batch.column(0).take(pa.array([at] * len(found), pa.int64())),
                     pa.array([f" {w.decode('utf-8')} " for w in found], pa.string()),
                     pa.array([min(size, len(words))] * len(found), pa.int32())],
                    names=["item_id", "window", "words"],
                )

    named = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    windows = named.mapInArrow(cut, "item_id string, window string, words int")
    return windows.groupBy("window", "words").agg(F.collect_set("item_id").alias("items"))


def _automaton(windows: list[tuple[str, int, list[str]]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, words, items in windows:
        automaton.add_word(window, (words, items))
    automaton.make_automaton()
    return automaton


def _spans(data: bytes, hit: np.ndarray) -> list[dict]:
    """Runs of hit words with their place in the text: ``first`` to ``end`` in words, ``start`` to ``stop`` in code points."""
    border = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    solid = np.frombuffer(data.translate(_reduced), np.uint8) != 32
    edge = np.flatnonzero(np.diff(np.r_[False, solid, False]))
    characters = np.r_[0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)]
    first, end = border[::2], border[1::2]
    start, stop = characters[edge[2 * first]], characters[edge[2 * end - 1]]
    return [dict(zip(("first", "end", "start", "stop"), map(int, run))) for run in zip(first, end, start, stop)]


def _scan(docs: DataFrame, windows: list[tuple[str, int, list[str]]]) -> DataFrame:
    """``docs`` with the places of ``windows`` added to its columns ``hits`` and ``items``."""
    shipped = docs.sparkSession.sparkContext.broadcast(windows)
    names = docs.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                column = dict(zip(names, part.columns))
                counts, hits, items = [], column["hits"].to_pylist(), column["items"].to_pylist()
                for row, text in enumerate(column["text"]):
                    data = (text.as_py() or "").encode("utf-8")
                    words = data.translate(_reduced).split()
                    counts.append(len(words))
                    reduced = f" {b' '.join(words).decode('utf-8')} "
                    found = list(automaton.iter(reduced)) if words and len(automaton) else ()
                    if found:
                        spaces = np.flatnonzero(np.frombuffer(reduced.encode("utf-32-le"), np.uint32) == 32)
                        ends = np.searchsorted(spaces, [end for end, _ in found])
                        steps = np.zeros(len(words) + 1, np.int64)
                        np.add.at(steps, ends - [size for _, (size, _) in found], 1)
                        np.add.at(steps, ends, -1)
                        hit = np.cumsum(steps[:-1]) > 0
                        for run in hits[row]:
                            hit[run["first"] : run["end"]] = True
                        hits[row] = _spans(data, hit)
                        items[row] = sorted({*items[row], *(i for _, (_, own) in found for i in own)})
                column |= {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(hits, _found_type),
                           "items": pa.array(items, pa.list_(pa.string()))}
                yield pa.record_batch(list(column.values()), names=list(column))

    return docs.mapInArrow(search, docs.schema)


def mark_leaks(docs: DataFrame, items: DataFrame, size: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the places where a window of ``items`` (``item_id``, ``text``) occurs.

    Adds ``n_words``, ``hits`` (runs of words inside any window: ``first`` to
    ``end`` counted in words, ``start`` to ``stop`` in characters of the text)
    and ``items`` (ids of the items found, sorted as strings); columns of these
    names are replaced.  An item of fewer than ``size`` words is one window, one
    without words has none.  Items that share an id count as one, and items
    without an id mark words but are not listed.  NULL and empty texts have no
    words.  Empty tables are allowed on either side.
    """
    spark = docs.sparkSession
    windows = written(item_windows(items, size), "leak-windows")
    held = F.octet_length("window") + F.coalesce(F.aggregate("items", F.lit(0), lambda n, x: n + F.octet_length(x) + 8), F.lit(0))
    blocks = 1 + int(windows.agg(F.sum(held)).first()[0] or 0) // block_bytes
    marked = docs.drop("n_words", "hits", "items").withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": F.array().cast(FOUND), "items": F.array().cast("array<string>")}
    )
    before = None
    for block in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        marked = _scan(marked, [tuple(r) for r in own.collect()])
        if block < blocks - 1:
            marked = written(marked, "leak-marked")
            if before is not None:
                discard(before)
            before = marked
    discard(windows)
    return marked


def documents_with_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items those are."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    marked = mark_leaks(read_documents(spark, data_dir).select("doc_id", "text"), items)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["first"])
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
