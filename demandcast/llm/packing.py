"""Packs tokenised documents into training sequences with next to no padding.

Documents longer than a sequence are cut into whole sequences and a rest.  The
rests are combined by minimum bin slack: for each sequence a subset-sum over
the lengths still left finds the selection that fills it closest to capacity.
Only the number of rests of each length matters, so one selection is repeated
as often as the counts allow, and the plan stays small for any number of
documents.  Sequences that no selection fills completely are laid end to end
and cut at the sequence length, which leaves one padded sequence in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandcast.llm.bpe_stream import StreamingEncoder, tokenizer_text
from demandcast.llm.frames import read_documents, written

SEQUENCE = 4096
END_OF_DOCUMENT = 2
ROWS_PER_RANK_GROUP = 50_000

PLAN = (
    "__length int, __first long, __end long, __per long, __at long, __total long, __base long, __tail boolean"
)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum is closest to ``room`` without exceeding it.

    Bit s of ``reached`` tells whether some selection sums to s.  Lengths are
    added from the longest down, copies in doubling lots, until ``room`` itself
    is reached; the counts are then traced back.
    """
    mask = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        steps.append((length, reached))
        left, lot = min(counts[length], room // length), 1
        while left:
            lot = min(lot, left)
            reached |= (reached << (length * lot)) & mask
            left -= lot
            lot *= 2
        if reached >> room:
            break
    rest, taken = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        n = 0
        while not (before >> rest) & 1:
            rest -= length
            n += 1
        if n:
            taken[length] = n
    return taken


def sequence_plan(counts: dict[int, int], capacity: int = SEQUENCE) -> list[tuple]:
    """Where the pieces of each length go, by their rank among pieces of that length.

    A row says: ranks ``first`` to ``end`` go ``per`` at a time into successive
    sequences from ``base``, beginning at offset ``at``.  Rows of the tail count
    positions in one long run instead, ``total`` being the step from one
    selection to the next.
    """
    left = {x: n for x, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    full, loose = [], []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        chosen = fullest({x: n for x, n in rest.items() if n}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[x] // n for x, n in chosen.items())
        at, rows = 0, []
        for length, n in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], used[length] + n * times, n, at))
            at += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        (full if at == capacity else loose).append((rows, at, times))
    plan, base = [], 0
    for rows, total, times in full:
        plan += [(*r, total, base, False) for r in rows]
        base += times
    run = base * capacity
    for rows, total, times in loose:
        plan += [(*r, total, run, True) for r in rows]
        run += times * total
    return plan


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` has ``row``, ``start`` and ``length`` (1 to ``capacity``), the
    first two telling pieces apart.  A piece across the border of two sequences
    comes back as two.  An empty table gives an empty table.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    groups = max(1, max(counts.values(), default=0) // ROWS_PER_RANK_GROUP)
    grouped = pieces.withColumn("__group", F.pmod(F.xxhash64("row", "start"), F.lit(groups)))
    within = Window.partitionBy("length", "__group").orderBy("row", "start")
    ranked = grouped.withColumn("__rank", (F.row_number().over(within) - 1).cast("long"))
    if groups > 1:
        before = Window.partitionBy("__of").orderBy("__in").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (
            grouped.groupBy(F.col("length").alias("__of"), F.col("__group").alias("__in")).count()
            .select("__of", "__in", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
        )
        ranked = ranked.join(
            offsets, (F.col("length") == F.col("__of")) & (F.col("__group") == F.col("__in"))
        ).withColumn("__rank", F.col("__rank") + F.col("__before"))
    plan = F.broadcast(pieces.sparkSession.createDataFrame(sequence_plan(counts, capacity), PLAN))
    k = F.col("__rank") - F.col("__first")
    position = (
        F.expr("(__rank - __first) div __per") * F.when(F.col("__tail"), F.col("__total")).otherwise(capacity)
        + F.when(F.col("__tail"), F.col("__base")).otherwise(F.col("__base") * capacity)
        + F.col("__at")
        + (k % F.col("__per")) * F.col("length")
    )
    placed = ranked.join(
        plan,
        (F.col("length") == F.col("__length")) & F.col("__rank").between(F.col("__first"), F.col("__end") - 1),
    ).select("row", "start", "length", position.alias("__position"))
    room = capacity - F.col("__position") % capacity
    first = F.least(F.col("length").cast("long"), room)
    halves = F.array(
        F.struct(F.col("start"), first.alias("length"), F.col("__position").alias("at")),
        F.struct((F.col("start") + first).alias("start"), (F.col("length") - first).alias("length"), (F.col("__position") + first).alias("at")),
    )
    return placed.select("row", F.inline(F.filter(halves, lambda h: h["length"] > 0))).selectExpr(
        "row", "start", "length", f"`at` div {capacity} AS sequence_id", f"`at` % {capacity} AS offset"
    )


def tokenised(docs: DataFrame, definition: str) -> DataFrame:
    """Token ids of each document, closed by the end-of-document id, written to shared storage.

    Columns: ``row`` (a number of its own for each input row), ``doc_id``,
    ``tokens`` and ``ids`` (two bytes an id where the vocabulary allows, else four).
    """
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shipped.value)
        kind = id_type(encoder.size)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [
                    np.append(np.frombuffer(encoder.encode(t.as_py() or ""), "<u4"), END_OF_DOCUMENT).astype(kind)
                    for t in part.column(1)
                ]
                yield pa.record_batch(
                    [part.column(0), pa.array(map(len, ids), pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                    names=["doc_id", "tokens", "ids"],
                )

    ids = docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {dict(docs.dtypes)['doc_id']}, tokens long, ids binary"
    )
    return written(ids.withColumn("row", F.monotonically_increasing_id()), "packing-ids")


class LibraryEncoder(StreamingEncoder):
    """The same ids, with new words encoded by the tokenizers library, which is faster at it."""

    def word_ids(self, word: str) -> list[int]:
        if self._model is None:
            self._model = Tokenizer.from_str(self._definition).model
        return [t.id for t in self._model.tokenize("".join(map(self.bytes_as.__getitem__, word.encode("utf-8"))))]

    _model = None


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> LibraryEncoder:
    return LibraryEncoder(definition)


def id_type(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE) -> DataFrame:
    """Pieces of ``docs`` with their place in sequences of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``start`` and ``length`` of the piece in its document,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (little-endian
    unsigned 32-bit).  NULL and empty texts consist of the end-of-document id.
    Repeated rows are packed one by one; other columns are dropped.
    """
    tokens = tokenised(docs, definition)
    starts = F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(capacity).cast("long"))
    pieces = tokens.select("row", "tokens", F.explode(starts).alias("start")).select(
        "row", "start", F.least(F.col("tokens") - F.col("start"), F.lit(capacity)).cast("int").alias("length")
    )
    places = (
        place_pieces(pieces, capacity)
        .groupBy(F.col("row").alias("__row"))
        .agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("places"))
    )
    kind = id_type(encoder_of(definition).size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                lists = part.column(3)
                flat = lists.flatten()
                owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                start, length = flat.field(0).to_numpy(), flat.field(1).to_numpy()
                ids = [np.frombuffer(x.as_py(), kind) for x in part.column(2)]
                own = [ids[o][s : s + n].astype("<u4").tobytes() for o, s, n in zip(owner, start, length)]
                yield pa.record_batch(
                    [part.column(0).take(pa.array(owner)), flat.field(0), flat.field(1),
                     part.column(1).take(pa.array(owner)), flat.field(2), flat.field(3), pa.array(own, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return (
        tokens.join(places, F.col("row") == F.col("__row"))
        .select("doc_id", "tokens", "ids", "places")
        .mapInArrow(
            cut,
            f"doc_id {dict(docs.dtypes)['doc_id']}, start long, length long, doc_tokens long, "
            "sequence_id long, offset long, ids binary",
        )
    )


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document is packed, with a checksum of its ids."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_text()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
