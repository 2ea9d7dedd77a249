"""Even shards from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring.  A row belongs to the shard of
the next node clockwise from its key; where that shard is full, the row goes on
clockwise to the next shard with room.  Shards end up with row counts at most
one apart, and only overflowing rows leave their home shard, so a changed shard
count moves few rows.

The ring has a fixed number of cells.  Only the row count of each cell reaches
the driver, which deals whole cells or ranges of ranks inside a cell to shards;
the rows themselves are placed by one window and one small join.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.frames import read_documents

CELL_BITS = 16
NODES_PER_SHARD = 128
SHARDS = 24


def ring_nodes(shards: int, nodes_per_shard: int = NODES_PER_SHARD) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in clockwise order."""
    at = lambda s, v: int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=8).digest())
    return sorted((at(s, v) >> (64 - CELL_BITS), s) for s in range(shards) for v in range(nodes_per_shard))


def deal_cells(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of which cell go to which shard, and at which slot they begin.

    Returns (cell, first rank, end rank, shard, slot of the first rank).
    """
    nodes = ring_nodes(shards)
    cells = [c for c, _ in nodes]
    each, more = divmod(sum(counts.values()), shards)
    room = [each + (s < more) for s in range(shards)]
    filled = [0] * shards
    onward = list(range(len(nodes)))  # node -> a node clockwise that may have room

    def open_node(at: int) -> int:
        path = []
        while filled[nodes[at][1]] >= room[nodes[at][1]]:
            path.append(at)
            at = onward[at] if onward[at] != at else (at + 1) % len(nodes)
        for p in path:
            onward[p] = at
        return at

    dealt, overflow = [], []

    def place(cell: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - filled[shard])
        if taken > 0:
            dealt.append((cell, first, first + taken, shard, filled[shard]))
            filled[shard] += taken
        return first + max(taken, 0)

    for cell, n in sorted(counts.items()):
        home = bisect_left(cells, cell) % len(nodes)
        if (first := place(cell, 0, n, nodes[home][1])) < n:
            overflow.append((cell, home, first, n))
    for cell, node, first, n in overflow:
        while first < n:
            node = open_node(node)
            first = place(cell, first, n, nodes[node][1])
    return dealt


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``key`` should tell rows apart.  Rows with a NULL key are spread by their
    other columns.  Repeated rows take a slot each.  All columns pass through;
    columns named ``shard`` or ``slot`` are replaced.  An empty table gives an
    empty table.
    """
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    content = F.xxhash64(*(F.col(f"`{c}`") for c, kind in rows.dtypes if not kind.startswith("map")))
    placed = rows.withColumn(
        "__at", F.when(F.col(key).isNull(), content).otherwise(F.xxhash64(F.col(key)))
    ).withColumn("__cell", F.shiftrightunsigned("__at", 64 - CELL_BITS).cast("int"))
    counts = {r[0]: r[1] for r in placed.groupBy("__cell").count().collect()}
    plan = rows.sparkSession.createDataFrame(
        deal_cells(counts, shards), "__own int, __first long, __end long, shard int, __slot long"
    )
    rank = F.row_number().over(Window.partitionBy("__cell").orderBy("__at", key)) - 1
    return (
        placed.withColumn("__rank", rank)
        .join(
            F.broadcast(plan),
            (F.col("__cell") == F.col("__own"))
            & (F.col("__rank") >= F.col("__first"))
            & (F.col("__rank") < F.col("__end")),
        )
        .withColumn("slot", F.col("__slot") + F.col("__rank") - F.col("__first"))
        .select(*(F.col(f"`{c}`") for c in columns), "shard", "slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return assign_shards(read_documents(spark, data_dir).select("doc_id", "text"), "doc_id").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
