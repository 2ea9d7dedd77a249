"""Deletes later copies of passages that repeat line by line.

A document is a sequence of line ids.  Prefix doubling ranks all runs of 1, 2,
4, ... lines in sorted order, as a suffix array does, and runs of equal rank
form an interval with that many lines in common.  Two overlapping runs of equal
size name a run of any length between, so every passage of enough words gets an
interval of its own; the earliest member stays and the others are deleted.

Runs that occur once drop out of each round.  A passage is just long enough to
hold the required words, and every line has one at least, so the number of
rounds does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.frames import MOST_SENT, discard, let, read_documents, words_of, written

MIN_WORDS = 50


def _row_key():
    return F.xxhash64("doc_id", "text")


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with a word: ``row``, ``doc_id``, ``pos`` among them, ``line`` number, ``id``, ``words``."""
    numbered = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda x, i: F.struct(i.alias("line"), F.xxhash64(x).alias("id"), F.size(words_of(x)).alias("words")),
    )
    return docs.select(
        _row_key().alias("row"), "doc_id", F.posexplode(F.filter(numbered, lambda x: x["words"] > 0)).alias("pos", "of")
    ).select("row", "doc_id", "pos", "of.*")


def _ranked(runs: DataFrame, keys: list[str]) -> DataFrame:
    """``rank`` of each run by ``keys`` among all that occur at least twice; the others go.

    After the sort, numbers that rise with the partition and the row follow the
    order of the keys without a pass through a single task.
    """
    repeated = runs.groupBy(*keys).agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    names = repeated.orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias("__rank"))
    names = written(names, "line-ranks")
    ranked = written(runs.join(names, keys).drop(*keys).withColumnRenamed("__rank", "rank"), "line-runs")
    discard(names)
    return ranked


def _passages(lines: DataFrame, min_words: int) -> DataFrame:
    """(first, size) of each shortest run with ``min_words`` that begins or ends at some repeated line."""

    def shortest(found: list[dict]) -> list[dict]:
        runs: set[tuple[int, int]] = set()
        a, total, settled = 0, 0, -1  # lines a to b hold ``total`` words; starts up to ``settled`` have their run
        for b, line in enumerate(found):
            if b and line["pos"] != found[b - 1]["pos"] + 1:
                a, total, settled = b, 0, b - 1
            total += line["words"]
            while total - found[a]["words"] >= min_words:
                total -= found[a]["words"]
                a += 1
            if total >= min_words:
                runs.update((x, b) for x in (*range(settled + 1, a), a))
                settled = a
        return [{"first": found[x]["pos"], "size": b - x + 1} for x, b in sorted(runs)]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shortest(list(x)) for x in batch["of"]]
            yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], "runs": found})

    kind = dict(lines.dtypes)["doc_id"]
    return (
        lines.groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("pos", "words"))).alias("of"))
        .mapInPandas(search, f"row long, doc_id {kind}, runs array<struct<first:int,size:int>>")
        .select("row", "doc_id", F.inline("runs"))
    )


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``row`` and the numbers of its ``lines`` that belong to a passage met earlier.

    Earlier means a smaller ``doc_id``, or a smaller line number in the same document.
    """
    lines = _lines(docs)
    repeated = lines.groupBy("id").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("id")
    lines = written(lines.join(repeated, "id"), "line-repeated")
    runs = written(_passages(lines, min_words), "line-passages")
    longest = runs.agg(F.max("size")).first()[0] or 0

    level, at, named = _ranked(lines.select("row", "pos", "id"), ["id"]), 1, []
    levels = [level]
    while at <= longest:
        wanted = runs.where(F.col("size").between(at, 2 * at - 1))
        head = level.select("row", F.col("pos").alias("first"), F.col("rank").alias("head"))
        tail = level.select("row", F.col("pos").alias("__tail"), F.col("rank").alias("tail"))
        named.append(
            wanted.withColumn("__tail", F.col("first") + F.col("size") - at)
            .join(head, ["row", "first"]).join(tail, ["row", "__tail"]).drop("__tail")
        )
        if 2 * at <= longest:
            onward = level.select("row", (F.col("pos") - at).alias("pos"), F.col("rank").alias("onward"))
            level = _ranked(level.join(onward, ["row", "pos"]), ["rank", "onward"])
            levels.append(level)
        at *= 2
    if not named:
        return runs.select("row", F.array().cast("array<int>").alias("lines")).limit(0)
    passages = written(reduce(DataFrame.unionByName, named), "line-named")
    place = F.struct("doc_id", "row", "first")
    interval = ["size", "head", "tail"]
    earliest = passages.groupBy(*interval).agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("times"))
    # Passages of a document overlap: each adds only the lines after those before it.
    before = Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    copies = (
        passages.join(earliest.where("times > 1"), interval)
        .where(~place.eqNullSafe(F.col("earliest")))
        .select("row", "first", (F.col("first") + F.col("size") - 1).alias("last"))
        .withColumn("first", F.greatest("first", F.max("last").over(before) + 1))
        .where("first <= last")
        .select("row", F.explode(F.sequence("first", "last")).alias("pos"))
    )
    removed = copies.join(lines.select("row", "pos", "line").distinct(), ["row", "pos"]).groupBy("row").agg(
        F.collect_set("line").alias("lines")
    )
    found = written(removed, "line-copies")
    discard(lines, runs, passages, *levels)
    return found


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later copies of passages of whole lines with at least ``min_words`` words.

    Adds ``removed_lines``, the number of lines taken out (a column of that name
    is replaced).  Rows equal in ``doc_id`` and ``text`` count as one document
    and lose the same lines.  NULL texts stay NULL and lines without words stay.
    An empty table gives an empty table.
    """
    copies = later_copies(docs, min_words).select(F.col("row").alias("__key"), F.col("lines").alias("__lines"))
    keyed = docs.drop("removed_lines").withColumn("__key", _row_key())
    if copies.count() <= MOST_SENT:  # only documents that lose lines move to where those are listed
        changed = F.broadcast(copies.select("__key"))
        whole = keyed.join(changed, "__key", "left_anti").withColumn("removed_lines", F.lit(0).cast("long"))
        found = keyed.join(changed, "__key", "left_semi").join(copies, "__key")
    else:
        whole, found = None, keyed.join(copies, "__key", "left")
    kept = let(F.split("text", "\n"), lambda found: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(found) - 1), "__lines"), lambda i: found[i]), "\n"
    ))
    shortened = found.withColumn("text", F.when(F.col("__lines").isNull(), F.col("text")).otherwise(kept)).withColumn(
        "removed_lines", F.coalesce(F.size("__lines"), F.lit(0)).cast("long")
    )
    columns = [*docs.drop("removed_lines").columns, "removed_lines"]
    return shortened.select(columns) if whole is None else whole.select(columns).unionByName(shortened.select(columns))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of repeated passages, and how many lines that took."""
    docs = read_documents(spark, data_dir)
    return drop_repeated_lines(docs.select("doc_id", "text")).select("doc_id", "removed_lines", "text")
