"""Filters page captures by dated URL lists, as the lists stood when each page was fetched.

A list is a history of changes: on some day an entry was added to a list or
taken off it.  The changes become validity intervals, and a capture is held
against the entries of its host, its parent domains and its path that were
active at fetch time.  A page fetched before its host was listed stays allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"
PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name``, ``entry``, ``valid_from`` and ``valid_to`` (exclusive, NULL while still listed).

    ``changes`` has ``list_name``, ``entry`` (a domain, or a host with a path),
    ``changed_at`` and ``listed`` (true: added, false: taken off).  Repeated
    changes have no further effect; of two at the same moment the removal comes
    last.  Rows with a NULL in any of these columns are ignored.
    """
    entry = F.lower(F.rtrim(F.col("entry"), F.lit("/")))
    history = Window.partitionBy("list_name", "entry").orderBy("changed_at", F.col("listed").desc())
    return (
        changes.select("list_name", entry.alias("entry"), "changed_at", "listed").dropna()
        .withColumn("before", F.lag("listed").over(history))
        .where(F.coalesce("before", F.lit(False)) != F.col("listed"))
        .withColumn("valid_to", F.lead("changed_at").over(history))
        .where("listed")
        .select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def url_host(url: Column) -> Column:
    """Host of a URL in lower case; empty where there is none."""
    return F.lower(F.regexp_extract(url, HOST, 1))


def _covering_entries(url: Column, depth: Column) -> Column:
    """Every list entry that would cover ``url``: host, parent domains, and paths down to ``depth``."""
    labels = F.split(url_host(url), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, PATH, 1)), "/"), lambda s: s != "")
    levels = F.least(F.size(steps), depth)
    paths = F.transform(
        F.when(levels > 0, F.sequence(F.lit(1), levels)).otherwise(F.array().cast("array<int>")),
        lambda n: F.concat_ws("/", url_host(url), F.slice(steps, F.lit(1), n)),
    )
    return F.array_distinct(F.concat(domains, paths))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``lists`` (sorted names of the lists that held the URL when fetched) and ``allowed``.

    ``captures`` needs ``url`` and ``fetched_at``; columns named ``lists`` or
    ``allowed`` are replaced and all others pass through.  Captures with a NULL
    or malformed URL, or without fetch time, match no entry and are allowed.
    Repeated captures are judged alike.  An empty list allows everything.

    Only distinct pairs of URL and fetch time meet the lists.  The entries of a
    crowded host are joined to them, not the other way round, and Spark splits
    a join partition that grows too large.
    """
    intervals = validity_intervals(changes)
    slashes = F.length("entry") - F.length(F.translate("entry", "/", ""))
    depth = F.broadcast(intervals.agg(F.coalesce(F.max(slashes), F.lit(0)).alias("depth")))
    fetched = captures.select(F.col("url").alias("__url"), F.col("fetched_at").alias("__at")).dropna().distinct()
    active = (F.col("valid_from") <= F.col("__at")) & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to")))
    found = (
        fetched.join(depth)
        .select("__url", "__at", F.explode(_covering_entries(F.col("__url"), F.col("depth"))).alias("entry"))
        .join(intervals, "entry")
        .where(active)
        .groupBy("__url", "__at")
        .agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    )
    return (
        captures.drop("lists", "allowed")
        .join(found, (F.col("url") == F.col("__url")) & (F.col("fetched_at") == F.col("__at")), "left")
        .drop("__url", "__at")
        .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
        .withColumn("allowed", F.size("lists") == 0)
    )
