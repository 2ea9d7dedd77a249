"""Removes every byte of a text that an earlier text already holds in a long string.

A string counts when it has at least 100 bytes and also starts earlier in the
corpus.  Sorting all suffixes would bring equal strings together, but most never
repeat.  Each 100-byte window is therefore dealt by the smallest hash of the
32-byte strings inside it, which equal windows share, and neighbouring windows
with the same hash form one slice.  Slices with a hash of their own are settled,
and so are copies of a whole slice: only its place and a digest travel, and all but
the earliest are covered.  Bytes are sent for the earliest of each content, if other
contents share its hash.  There each task sorts the windows: a multikey sort on a few
eight-byte keys splits most of them, and blind tries order the groups that still
have a long common prefix.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.frames import read_documents
from demandcast.llm.text_hashes import gram_hashes, mixed, stretch_hashes, text_steps

WIDTH = 100
GRAM = 32
SHALLOW_KEYS = 8
BYTES_PER_SORT = 4_000_000


def window_slices(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """Slices of windows that share their smallest hash: text, first window, window count, hash, periodic."""
    n = len(data) - WIDTH + 1
    if n <= 0:
        return (*(np.zeros(0, np.int64) for _ in range(4)), np.zeros(0, bool))
    grams = gram_hashes(data, GRAM)
    repeats = np.r_[0, np.cumsum(_periodic(grams))]
    least, span = grams, 1
    while 2 * span <= WIDTH - GRAM + 1:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = WIDTH - GRAM + 1 - span
    least = np.minimum(least[: len(least) - rest], least[rest:])
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))[:n]
    inside = np.arange(n) + WIDTH <= borders[text + 1]
    new = np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]]
    starts = np.flatnonzero(new & inside)
    last = np.r_[np.flatnonzero(new), n]
    ends = last[np.searchsorted(last, starts, "right")]
    ends = np.minimum(ends, borders[text[starts] + 1] - WIDTH + 1)
    first, beyond = -(-starts // GRAM), (ends + WIDTH - GRAM) // GRAM + 1
    periodic = repeats[np.minimum(beyond, len(repeats) - 1)] > repeats[np.minimum(first, len(repeats) - 1)]
    periodic |= ends - starts > WIDTH - GRAM + 1
    return text[starts], starts - borders[text[starts]], ends - starts, least[starts].view(np.int64), periodic


def _periodic(grams: np.ndarray) -> np.ndarray:
    """Whether the hash at every 32nd position comes again within a window.

    Two equal windows at most that far apart make the text between them
    periodic, and such a stretch always holds one of these positions.  Windows
    further apart are in one slice only if it has more windows than a window has
    strings, which no slice has whose smallest hash occurs once.
    """
    reach = WIDTH - GRAM
    padded = np.r_[grams, np.zeros(reach, np.uint64)]
    here, found = grams[::GRAM], np.zeros(len(grams[::GRAM]), bool)
    for step in range(1, reach + 1):
        found |= here == padded[step : step + len(grams) : GRAM]
    return found


class BlindTrie:
    """Orders strings of equal length; inner nodes know only where strings part, not what lies between."""

    def __init__(self, first: bytes, item: int):
        self.root: list = [first, [item]]  # a leaf: string, items; a branch: depth, children by byte

    def add(self, string: bytes, item: int) -> None:
        node = self.root
        while isinstance(node[0], int):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[0] == string:
            node[1].append(item)
            return
        low, high = 0, len(string)  # binary search for the length of the common prefix
        while low + 1 < high:
            middle = (low + high) // 2
            if node[0][:middle] == string[:middle]:
                low = middle
            else:
                high = middle
        if node[0][0] != string[0]:
            low = 0
        at = self.root
        while isinstance(at[0], int) and at[0] < low:
            at = at[1][string[at[0]]]
        if isinstance(at[0], int) and at[0] == low:
            at[1][string[low]] = [string, [item]]
        else:
            at[:] = [low, {node[0][low]: at[:], string[low]: [string, [item]]}]

    def groups(self) -> Iterator[list[int]]:
        """Items of equal strings, in order of the strings."""
        open_nodes = [self.root]
        while open_nodes:
            key, below = open_nodes.pop()
            if isinstance(key, int):
                open_nodes += [below[c] for c in sorted(below, reverse=True)]
            else:
                yield below


def equal_windows(data: bytes, at: np.ndarray) -> Iterator[Iterable[int]]:
    """Groups of indexes into ``at`` whose windows in ``data`` are equal, singles left out."""
    raw = np.frombuffer(data + bytes(8), np.uint8)
    words = np.zeros(len(data) + 1, np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | raw[i : i + len(words)]
    order = np.arange(len(at))
    group = np.zeros(len(at), np.int64)
    for key in range(SHALLOW_KEYS):
        word = words[at[order] + 8 * key]
        by = np.lexsort((word, group)) if key else np.argsort(word)
        order, group, word = order[by], group[by], word[by]
        new = np.r_[True, (group[1:] != group[:-1]) | (word[1:] != word[:-1])]
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1
        order, group = order[shared], group[shared]
        if not len(order):
            return
    for deep in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        strings = [(data[p : p + WIDTH], i) for p, i in zip(at[deep].tolist(), deep.tolist())]
        trie = BlindTrie(*strings[0])
        for string, i in strings[1:]:
            trie.add(string, i)
        yield from (g for g in trie.groups() if len(g) > 1)


def later_windows(slices: list[tuple]) -> Iterator[tuple[int, int, int]]:
    """(row, start, end) of bytes in windows that also start earlier.

    ``slices`` are (key, doc_id, row, start, periodic, bytes).  Of slices with
    equal bytes all but the earliest are covered whole.  The earliest is sorted
    where other slices share its key, or where its text repeats in itself.
    """
    first: dict[bytes, tuple] = {}
    for piece in sorted(slices, key=lambda s: (s[1] is not None, *s[1:4])):
        _, _, row, start, _, content = piece
        if content in first:
            if first[content][2:4] != (row, start):
                yield row, start, start + len(content)
        else:
            first[content] = piece
    variants = Counter(piece[0] for piece in first.values())
    contents = [c for c, piece in first.items() if piece[4] or variants[piece[0]] > 1]
    if not contents:
        return
    sizes = np.array([len(c) - WIDTH + 1 for c in contents])
    borders = np.cumsum([0, *map(len, contents)])[:-1]
    owner = np.repeat(np.arange(len(contents)), sizes)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    later = np.zeros(len(owner), bool)
    for same in equal_windows(b"".join(contents), borders[owner] + inner):
        # Slices stand in order of their place in the corpus, and so do their windows.
        later[same] = True
        later[min(same)] = False
    marked = np.flatnonzero(later)
    if len(marked):
        parts = np.flatnonzero((np.diff(marked) > 1) | (np.diff(owner[marked]) > 0)) + 1
        for run in np.split(marked, parts):
            row, start = first[contents[owner[run[0]]]][2:4]
            yield row, start + int(inner[run[0]]), start + int(inner[run[-1]]) + WIDTH


def _joined(text: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each stretch of neighbouring slices of one text."""
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    apart = (text[1:] != text[:-1]) | (start[1:] != start[:-1] + size[:-1])
    return np.flatnonzero(np.r_[True, apart]), np.flatnonzero(np.r_[apart, True])


def placed_slices(data: np.ndarray, borders: np.ndarray, doc_ids: list, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Slices of a group of texts: text, first window, window count, hash, digest, periodic, copy.

    Of slices with equal bytes the earliest stays.  The others are copies, joined
    with their neighbours and dealt by a hash of their place, so that a passage
    that very many texts share does not send them all to one task.
    """
    text, start, size, key, periodic = window_slices(data, borders)
    digest = stretch_hashes(data, borders[text] + start, borders[text] + start + size + WIDTH - 1).view(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (doc_ids[i] is not None, doc_ids[i], rows[i]))
    new = np.r_[0, np.diff(rows[order]) != 0]  # rows equal in id and text hold the same place
    place = np.zeros(len(rows), np.int64)
    place[order] = np.cumsum(new)
    place = place[text]

    by = np.lexsort((start, place, digest, key))
    leads = np.flatnonzero(np.r_[True, (key[by][1:] != key[by][:-1]) | (digest[by][1:] != digest[by][:-1])][: len(by)])
    lead = np.zeros(len(by), np.int64)
    lead[by] = np.repeat(by[leads], np.diff(np.r_[leads, len(by)]))
    first = lead == np.arange(len(by))
    copy = np.flatnonzero((place != place[lead]) | (start != start[lead]))

    a, b = _joined(text[copy], start[copy], size[copy])
    a, b = copy[a], copy[b]
    spread = mixed(rows[text[a]].view(np.uint64) + start[a].astype(np.uint64)).view(np.int64)
    none = np.zeros(len(a), np.int64)
    found = (text, start, size, key, digest, periodic, ~first)
    copies = (text[a], start[a], start[b] + size[b] - start[a], spread, none, none > 0, none == 0)
    return tuple(np.r_[x[first], y] for x, y in zip(found, copies))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (the text in UTF-8), ``spans`` removed (start, end in bytes) and ``kept`` bytes.

    Earlier means a smaller ``doc_id``, or an earlier start in the same document.
    NULL counts as an empty text; texts under 100 bytes are kept.  Rows equal in
    ``doc_id`` and ``text`` count as one document, and each gets its result.
    Other columns are dropped.  An empty table gives an empty table.
    """
    kind = dict(docs.dtypes)["doc_id"]
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, borders in text_steps(batch.column(2)):
                ids, rows = (batch.column(i).slice(at, len(borders) - 1) for i in (1, 0))
                text, start, size, *rest = placed_slices(data, borders, ids.to_pylist(), rows.to_numpy())
                text = pa.array(text)
                yield pa.record_batch(
                    [rows.take(text), ids.take(text), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)),
                     *map(pa.array, rest)],
                    names=["row", "doc_id", "start", "size", "key", "digest", "periodic", "copy"],
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(2)[i].as_py().encode("utf-8")
                found = batch.column(3)[i].values
                start, size, copy = (found.field(k).to_numpy(zero_copy_only=False) for k in ("start", "size", "copy"))
                whole, sort = np.flatnonzero(copy), np.flatnonzero(~copy)
                a, b = _joined(np.zeros(len(whole)), start[whole], size[whole])
                a, b = whole[a], whole[b]
                at = np.r_[a, sort]
                ends = np.r_[start[b] + size[b], start[sort] + size[sort]] + WIDTH - 1
                same = pa.array(np.full(len(at), i))
                content = [None] * len(a) + [text[x:y] for x, y in zip(start[sort].tolist(), ends[len(a) :].tolist())]
                yield pa.record_batch(
                    [found.field("key").take(pa.array(at)), batch.column(1).take(same), batch.column(0).take(same),
                     pa.array(start[at]), pa.array(ends.astype(np.int32)), found.field("periodic").take(pa.array(at)),
                     pa.array(content, pa.binary())],
                    names=["key", "doc_id", "row", "start", "end", "periodic", "content"],
                )

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        last, total = None, 0

        def out() -> pa.RecordBatch:
            found = list(later_windows(held)) or [(0, 0, 0)]
            return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32()))], names=["row", "start", "end"])

        for batch in batches:
            settled = batch.filter(batch.column("content").is_null())
            yield settled.select(["row", "start", "end"])
            batch = batch.filter(batch.column("content").is_valid()).drop_columns("end")
            for piece in zip(*(c.to_pylist() for c in batch.columns)):
                if piece[0] != last and total > BYTES_PER_SORT:
                    yield out()
                    held, total = [], 0
                held.append(piece)
                last, total = piece[0], total + len(piece[-1])
        yield out()

    place = F.struct("doc_id", "row", "start")
    slices = (
        docs.select("row", "doc_id", "text")
        .mapInArrow(find, f"row long, doc_id {kind}, start int, size int, key long, digest long, periodic boolean, copy boolean")
        .repartition("key")
        .withColumn("earliest", F.min(place).over(Window.partitionBy("key", "digest")))
        .withColumn("copy", F.col("copy") | ~place.eqNullSafe(F.col("earliest")))
        .withColumn("contents", F.sum((~F.col("copy")).cast("int")).over(Window.partitionBy("key")))
        .where("copy OR periodic OR contents > 1")
    )
    # The hash of a copy has done its work; neighbouring copies become one span.
    per_row = slices.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "size", F.when(~F.col("copy"), F.col("key")).alias("key"), "periodic", "copy"))).alias("found")
    )
    spans = (
        docs.join(per_row, "row").select("row", "doc_id", "text", "found")
        .mapInArrow(cut, f"key long, doc_id {kind}, row long, start int, end int, periodic boolean, content binary")
        .repartition(F.coalesce("key", "row")).sortWithinPartitions("key")
        .mapInArrow(settle, "row long, start int, end int")
        .where("end > 0")
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                contents, merged, kept = [], [], []
                for text, spans in zip(part.column(1), part.column(2)):
                    data, runs = text.as_py().encode("utf-8"), []
                    for s in spans.as_py() or ():
                        if runs and s["start"] <= runs[-1]["end"]:
                            runs[-1]["end"] = max(runs[-1]["end"], s["end"])
                        else:
                            runs.append(s)
                    borders = [0, *(x for r in runs for x in (r["start"], r["end"])), len(data)]
                    contents.append(data)
                    merged.append(runs)
                    kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.record_batch(
                    [part.column(0), pa.array(contents, pa.binary()), pa.array(merged, span), pa.array(kept, pa.binary())],
                    names=["doc_id", "content", "spans", "kept"],
                )

    return (
        docs.join(spans, "row", "left").select("doc_id", "text", "spans")
        .mapInArrow(keep, f"doc_id {kind}, content binary, spans array<struct<start:int,end:int>>, kept binary")
    )


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of what is left."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "cast(octet_length(content) AS long) AS n_bytes",
        "cast(octet_length(content) - octet_length(kept) AS long) AS n_removed",
        "cast(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
