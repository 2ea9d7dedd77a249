"""Groups of near-duplicate documents.

Documents are sets of word shingles, hashed with one function.  A sketch keeps
the smallest hash of each part of the hash range.  Inverted lists of retained
values, four neighbouring ones at a time, bring similar documents together; the
share of equal values estimates their similarity and drops most chance
meetings; the rest is decided on the full sets.

Lists never produce all their pairs.  Every member is compared with the first of
its list, which settles most members of a large group of copies.  Lists that still
hold several groups are settled by an exact join: sets that are similar enough
share one of their rarest shingles, and the rarest shingles have few owners.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.frames import discard, read_documents, written
from demandcast.llm.text_hashes import mixed, shingle_sets

PARTS = 120
PER_KEY = 4
# The estimate from 120 values strays from the similarity by more than this in
# fewer than one pair of ten thousand, and groups hang together by many pairs.
ESTIMATE_MARGIN = 0.15
SURE_PARTS = 60
# Bits in one of Spark's bitmaps, and how many there are for each id that sets one.
MAP_BITS = 32_768
BITS_PER_ID = 16

_edges = np.array([(i << 64) // PARTS for i in range(PARTS)], np.uint64)


def _sketch(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest hash of each part of the range (0 where a part is empty) and the list keys."""
    at = np.searchsorted(found, np.r_[_edges])
    filled = at < np.r_[at[1:], len(found)]
    least = np.zeros(PARTS, np.uint64)
    least[filled] = found[at[filled]]
    rows = least.reshape(-1, PER_KEY)
    key = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for i in range(PER_KEY):
        key = mixed(key + rows[:, i])
    return least, key[rows.any(axis=1)]


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, shingle count, digest of the whole set, sketch and list keys of each document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, retained, keys = [], [], [], []
            for found in shingle_sets(batch.column(1), words):
                least, own = _sketch(found)
                counts.append(len(found))
                digests.append(int(mixed(found + np.uint64(1)).sum().view(np.int64)) if len(found) else 0)
                retained.append((least & np.uint64(0x7FFFFFFF)).astype(np.int32))
                keys.append(own.view(np.int64))
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.int64()),
                 pa.array(retained, pa.list_(pa.int32())), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n", "digest", "sketch", "keys"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        sketch, f"doc_id {kind}, n long, digest long, sketch array<int>, keys array<long>"
    )


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [s.view(np.int64) for s in shingle_sets(part.column(1), words)]
                yield pa.record_batch([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(hashed, f"id {dict(docs.dtypes)['doc_id']}, shingles array<long>")


def _maybe_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``docs`` whose id is in ``ids``, and about one in 16 of the others.

    Each id sets one bit of a few bitmaps, which take two bytes an id and are sent to
    every task, so no text moves.
    """
    maps = ids.count() * BITS_PER_ID // MAP_BITS + 1
    place = F.pmod(F.xxhash64("doc_id"), F.lit(maps * MAP_BITS))
    part, bit = F.floor(place / MAP_BITS).cast("int"), place % MAP_BITS
    bitmaps = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (bit % 8).cast("int")) == 1
    return docs.join(F.broadcast(bitmaps), (part == F.col("part")) & found, "left_semi")


def _of_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``docs`` whose id is in ``wanted``.

    The ids are written first.  Spark then knows how many there are, and moves texts
    only if the ids are too many to be sent to every executor.  Most texts that are
    not wanted stay in place even then.
    """
    ids = written(wanted.select("doc_id").distinct(), "near-ids")
    return _maybe_among(docs, ids).join(ids, "doc_id", "left_semi")


def _estimated(a: Column, b: Column) -> Column:
    """Share of equal retained values among parts that either document fills."""
    both = F.zip_with(a, b, lambda x, y: F.when((x == 0) & (y == 0), None).otherwise((x == y).cast("int")))
    filled = F.filter(both, lambda x: x.isNotNull())
    share = F.aggregate(filled, F.lit(0), lambda s, x: s + x) / F.size(filled)
    return F.when(F.size(filled) < SURE_PARTS, 1.0).otherwise(share)


def linked(pairs: DataFrame, sketched: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are at least ``percent`` similar."""
    kept = sketched.select("doc_id", "n", "sketch")
    side = lambda x: kept.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"s_{x}"))
    likely = (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
        .where(_estimated(F.col("s_a"), F.col("s_b")) >= percent / 100 - ESTIMATE_MARGIN)
        .select("a", "b")
    )
    likely = written(likely, "near-likely")
    wanted = likely.select(F.col("a").alias("doc_id")).union(likely.select("b"))
    sets = written(full_sets(_of_ids(docs, wanted), words), "near-sets")
    common = F.size(F.array_intersect("x", "y"))
    found = written(
        likely.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(100 * common >= percent * (F.size("x") + F.size("y") - common))
        .select("a", "b"),
        "near-linked",
    )
    discard(likely, sets)
    return found


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (a, b).

    Each round takes the smallest label among the neighbours and then the label
    of that label, so paths shorten by half or more.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "near-links")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")), "near-labels")
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        stepped = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("to")
        )
        onward = labels.select(F.col("id").alias("__at"), F.col("component").alias("__next"))
        moved = written(
            stepped.join(onward, F.col("to") == F.col("__at"), "left").select(
                "id", F.least("to", "__next").alias("component"), "old"
            ),
            "near-labels",
        )
        discard(labels)
        labels = moved
        if moved.where("component != old").isEmpty():
            discard(both)
            return labels


def _shared_lists(postings: DataFrame) -> DataFrame:
    """``key``, ``at``, ``doc_id``, ``n`` and first member ``a`` of all lists with two members at least."""
    lists = postings.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("a")).where("size > 1")
    return written(postings.join(lists.drop("size"), "key"), "near-lists")


def _labelled(members: DataFrame, *links: DataFrame) -> DataFrame:
    """``members`` of lists with the group ``c`` that the links put them in."""
    joined = components(reduce(DataFrame.union, links))
    labelled = members.join(joined, F.col("doc_id") == F.col("id"), "left").select(
        "key", "doc_id", "n", F.coalesce("component", "doc_id").alias("c")
    )
    labelled = written(labelled, "near-labelled")
    discard(joined)
    return labelled


def _contested(labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and group ``c`` of all members of lists that hold several groups."""
    lists = labelled.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low != high")
    return written(labelled.join(lists, "key", "left_semi").select("doc_id", "n", "c").distinct(), "near-contested")


def _shared_counts(members: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """``members`` with the number of their shingles that some other of them has too."""
    sets = full_sets(_of_ids(docs, members), words)
    own = (
        sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count(F.lit(1)).alias("times"), F.min("id").alias("doc_id"))
        .where("times = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone"))
    )
    shared = (F.col("n") - F.coalesce("alone", F.lit(0))).alias("shared")
    return members.join(own, "doc_id", "left").select("doc_id", "n", "c", shared)


def _able(labelled: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Members of lists with several groups that share enough shingles to be similar to any other."""
    contested = _contested(labelled)
    enough = 100 * F.col("shared") >= percent * F.col("n")
    found = written(_shared_counts(contested, docs, words).where(enough), "near-able")
    discard(labelled, contested)
    return found


def _rare_meetings(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) from different groups that can be similar enough.

    Two such sets have one of their rarest shingles in common: if all of these
    were missing in the other set, too few would be left.  Nor can they be similar
    if too few shingles of either are in any other set.
    """
    sets = written(
        full_sets(_of_ids(docs, members), words).select(
            F.col("id").alias("doc_id"), F.explode("shingles").alias("shingle")
        ),
        "near-shingles",
    )
    times = sets.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    rarest = F.sort_array(F.collect_list(F.struct("times", "shingle")))
    # At least ``least`` shingles are common to a set and any similar one, and ``least_as_smaller`` if that
    # one is no smaller.  Shingles that a set has alone are never common, so they are left out before.
    least = F.expr(f"({percent} * n + 99) div 100")
    least_as_smaller = F.expr(f"(2 * {percent} * n + 99 + {percent}) div (100 + {percent})")
    rare = written(
        sets.join(times, "shingle").groupBy("doc_id").agg(rarest.alias("rarest")).join(members, "doc_id")
        .select("doc_id", "n", "c", "shared", F.posexplode("rarest").alias("at", "of"))
        .where(F.col("at") <= F.col("shared") - least)
        .select("doc_id", "n", "c", "shared", "at", (F.col("at") <= F.col("shared") - least_as_smaller).alias("first"), "of.shingle"),
        "near-rare",
    )
    larger = rare.select("shingle", *[F.col(x).alias(f"{x}_b") for x in ("doc_id", "n", "c", "shared", "at")])
    # Nothing rarer than the first common shingle is common.
    common = F.least(F.col("shared") - F.col("at"), F.col("shared_b") - F.col("at_b"))
    pairs = (
        rare.where("first").join(larger, "shingle")
        .where((F.col("c") != F.col("c_b")) & (F.struct("n", "doc_id") < F.struct("n_b", "doc_id_b")))
        .where(100 * common >= percent * (F.col("n") + F.col("n_b") - common))
        .select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b")).distinct()
    )
    found = written(pairs, "near-pairs")
    discard(sets, rare)
    return found


def _similar_pairs(heads: DataFrame, docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, ...]:
    """Tables of links (a, b) that together connect all ``heads`` which similar pairs connect."""
    # A smaller set differs from any other by too much.
    postings = heads.where(100 * F.col("n") >= percent * (F.col("n") + 1)).select(
        "doc_id", "n", F.posexplode("keys").alias("at", "key")
    )
    members = _shared_lists(postings)
    # Later steps need the texts of these documents only.
    docs = written(_of_ids(docs, members), "near-texts")
    stars = members.where("a != doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = linked(stars, heads, docs, words, percent)
    able = _able(_labelled(members, links), docs, words, percent)
    # A list's first member may itself differ much; the one with the fewest shingles of its own is the most typical.
    lists = written(members.select("key", "doc_id").join(able, "doc_id"), "near-lists")
    typical = lists.groupBy("key").agg(F.max_by(F.struct("doc_id", "c"), F.col("shared") - F.col("n")).alias("of"))
    stars = (
        lists.join(typical, "key").where(F.col("c") != F.col("of.c"))
        .select(F.least("doc_id", "of.doc_id").alias("a"), F.greatest("doc_id", "of.doc_id").alias("b")).distinct()
    )
    second = linked(stars, heads, docs, words, percent)
    left = _able(_labelled(lists.select("key", "doc_id", "n"), links, second), docs, words, percent)
    pairs = _rare_meetings(left, docs, words, percent)
    third = linked(pairs, heads, docs, words, percent)
    discard(docs, members, able, lists, left, pairs)
    return links, second, third


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each document.

    Documents are linked where the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` per cent; A-Z counts as a-z.
    ``component_id`` is the smallest ``doc_id`` reachable over links, and only
    that document is ``kept``.  Texts without words, NULL ones included, have no
    shingles and no links.  Rows with the same ``doc_id`` count as one document
    each in the result.  An empty table gives an empty table.
    """
    docs = docs.select("doc_id", "text")
    sketched = written(sketches(docs, words), "near-sketches")
    same = sketched.where("n > 0").groupBy("n", "digest").agg(F.min("doc_id").alias("first"))
    same = written(same, "near-classes")
    heads = written(
        sketched.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "near-heads"
    )
    links = _similar_pairs(heads, docs, words, percent)
    labels = components(reduce(DataFrame.union, links))
    discard(heads, *links)
    of_class = same.join(labels, F.col("first") == F.col("id"), "left").select(
        F.col("n").alias("__n"), F.col("digest").alias("__digest"), F.coalesce("component", "first").alias("component")
    )
    groups = (
        sketched.join(of_class, (F.col("n") == F.col("__n")) & (F.col("digest") == F.col("__digest")), "left")
        .select(
            "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
    found = written(groups, "near-groups")
    discard(sketched, same, labels)
    return found


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles at 85 per cent."""
    return near_duplicate_groups(read_documents(spark, data_dir), words=3, percent=85)
