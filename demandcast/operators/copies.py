"""One row per transaction id, when most ids come once.

Rows sharing an id are identical, so only ids need to be compared.  The few ids that
come more than once are found first; all other rows stay where they are, and only
the repeated ones are gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.sources.sinks import write_and_read

ID = "transaction_id"
# Repeated ids that every executor can hold, at some 60 bytes each.
MOST_SENT = 6_000_000
# Ids that one task counts, at some 170 bytes each.
IDS_PER_TASK = 700_000
# Parts in which ids are counted to find those with very many copies.
PARTS = 4096


def repeated_ids(ids: DataFrame) -> DataFrame:
    """The ids that come more than once.

    Most ids come once, so counting them before the shuffle would only fill memory.
    They are dealt to as many tasks as their number needs instead.  An id with very
    many copies crowds its part of the ids; such parts are counted before the shuffle.
    """
    part = F.pmod(F.xxhash64(ID), F.lit(PARTS))
    sizes = dict(tuple(r) for r in ids.groupBy(part.alias("part")).count().collect())
    rows = sum(sizes.values())
    crowded = [p for p, n in sizes.items() if n - rows / PARTS > IDS_PER_TASK]
    found = _more_than_once(ids.where(~part.isin(crowded)).repartition(max(1, math.ceil(rows / IDS_PER_TASK)), ID))
    return found.unionByName(_more_than_once(ids.where(part.isin(crowded)))) if crowded else found


def _more_than_once(ids: DataFrame) -> DataFrame:
    return ids.groupBy(ID).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(ID)


def one_row_per_id(rows: DataFrame, work_path: str, source: DataFrame | None = None) -> DataFrame:
    """``rows`` with one copy of each ``transaction_id``; the repeated ids are written below ``work_path``.

    ``source`` may name a table that has all ids of ``rows``, and perhaps more, and is
    cheaper to read, such as the lines before they were parsed.
    """
    ids = (rows if source is None else source).select(ID).where(F.col(ID).isNotNull())
    repeated = write_and_read(rows.sparkSession, repeated_ids(ids), work_path)
    if repeated.count() > MOST_SENT:
        return rows.dropDuplicates([ID])
    repeated = F.broadcast(repeated)
    single = rows.where(F.col(ID).isNotNull()).join(repeated, ID, "left_anti")
    copied = rows.join(repeated, ID, "left_semi").unionByName(rows.where(F.col(ID).isNull()))
    return single.unionByName(copied.dropDuplicates([ID])).select(*rows.columns)
