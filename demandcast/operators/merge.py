"""Batch-by-batch merges into partitioned Parquet tables, safe to stop and rerun.

A table is partitioned by a bucket of its key.  Merging a batch:

1. computes the new content of every partition the batch touches (old
   rows of those partitions combined with the batch) into a staging table
   of that batch,
2. replaces only those partitions of the table from the staging table
   (dynamic partition overwrite), and
3. writes a commit marker for the batch.

A run stopped before step 3 replays the batch from its complete staging
table, or recomputes it when staging is incomplete (the table is then
untouched), so a batch is applied exactly once whatever the stops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.sources.sinks import path_exists, rows_written_as_they_come, table_is_complete

ARRIVAL_ROW = "_arrival_row"


def new_deliveries(spark: SparkSession, path: str, log_dir: str) -> Iterator[tuple[int, DataFrame]]:
    """(batch number, rows) of the files at ``path`` that ``log_dir`` does not list as applied.

    All files that came since the last run form one batch.  Their names are
    written down before the batch is handed out, so a batch that was not
    committed comes again with the same files, ahead of newer ones.
    ``_arrival_row`` orders the rows by the time of their file, its path and the row.
    """
    files = f"{log_dir}/files"
    columns = "path string, batch int"
    known = spark.read.schema(columns).parquet(files) if path_exists(spark, files) else spark.createDataFrame([], columns)
    last = known.agg(F.max("batch")).first()[0]
    if last is not None and not batch_committed(spark, log_dir, last):
        yield last, _delivered(spark, path, known.where(F.col("batch") == last))
    new = spark.read.format("binaryFile").load(path).select("path").join(known, "path", "left_anti")
    if not new.isEmpty():
        number = 0 if last is None else last + 1
        listed = f"{files}/batch={number}"
        new.write.mode("overwrite").parquet(listed)
        yield number, _delivered(spark, path, spark.read.parquet(listed))


def _delivered(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    names = [r["path"] for r in files.select("path").collect()]
    rows = spark.read.schema(spark.read.parquet(path).schema).parquet(*names)
    order = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    return rows.select("*", order.alias(ARRIVAL_ROW))


def batch_committed(spark: SparkSession, log_dir: str, batch: int) -> bool:
    return table_is_complete(spark, f"{log_dir}/batch={batch}")


def commit_batch(spark: SparkSession, log_dir: str, batch: int) -> None:
    """Durable marker that ``batch`` is fully applied."""
    spark.createDataFrame([(batch,)], "batch int").write.mode("overwrite").parquet(
        f"{log_dir}/batch={batch}"
    )


def merge_batch(
    spark: SparkSession,
    table: str,
    staging: str,
    batch: DataFrame,
    partition_col: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    few_values: bool = False,
) -> None:
    """Apply one batch to ``table`` through ``staging`` (see module notes).

    ``batch`` must carry ``partition_col``; ``combine(old_rows, batch)``
    returns the new content of the touched partitions.  With ``few_values`` of
    ``partition_col`` rows are written as they come, else tasks sort them first.
    """
    writing = rows_written_as_they_come if few_values else nullcontext
    if not table_is_complete(spark, staging):
        touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
        if path_exists(spark, table):
            old = spark.read.parquet(table).filter(F.col(partition_col).isin(touched))
        else:
            old = batch.limit(0)
        merged = combine(old.select(*batch.columns), batch)
        with writing(spark):
            merged.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    staged = spark.read.parquet(staging)
    with writing(spark):
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(table)
        )


def replace_by_key(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Upsert: a batch row replaces the stored row with the same key; others stay."""

    def combine(old: DataFrame, batch: DataFrame) -> DataFrame:
        return old.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)

    return combine


def add_by_key(
    keys: Sequence[str], additive: Sequence[str]
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Accumulate: additive columns of stored and batch rows with the same key are summed."""

    def combine(old: DataFrame, batch: DataFrame) -> DataFrame:
        both = old.unionByName(batch)
        others = [c for c in batch.columns if c not in keys and c not in additive]
        return both.groupBy(*keys).agg(
            *[F.sum(c).alias(c) for c in additive], *[F.first(c).alias(c) for c in others]
        ).select(*batch.columns)

    return combine
