"""Writing outputs and reading them back."""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Stored tables are written once and read often; ids and times take up to 40 % less space than with Spark's default.
COMPRESSION = "zstd"
# Partition values for which a task keeps a file open when it writes its rows as they come; a year has fewer days.
OPEN_FILES = 400
# Rows per partition value from which the files of single tasks are large enough.
ROWS_IN_PLACE = 30_000
_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def rows_written_as_they_come(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes inside keep several files open instead of sorting each task's rows.

    Only for tables with at most ``OPEN_FILES`` partition values.
    """
    before = spark.conf.get(_WRITERS_CONF)
    spark.conf.set(_WRITERS_CONF, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_WRITERS_CONF, before)


def can_stay_in_place(values: DataFrame) -> bool:
    """True when rows need not be gathered to be written in parts by ``values``, a single column.

    That takes few enough parts for every task to keep a file open for each, and many rows in a part.
    """
    value = values.columns[0]
    rows, parts = values.agg(F.count(value), F.count_distinct(value)).first()
    return 0 < parts <= OPEN_FILES and rows >= ROWS_IN_PLACE * parts


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), few_values: bool = False) -> None:
    """Overwrite a Parquet table; a rerun replaces the earlier output.

    A partitioned table is first rebalanced on its partition columns: AQE
    splits hot values and merges small ones to the advisory partition size,
    so each value lands in a few well-sized files instead of one small file
    from every task.  With ``few_values``, such as the two parts of a split or
    where :func:`can_stay_in_place` holds, the files of each task are large anyway,
    and rows are written where they are.
    """
    if not partition_by:
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    elif few_values:
        with rows_written_as_they_come(df.sparkSession):
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
    else:
        rows = df.hint("rebalance", *partition_by)
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path, compression=COMPRESSION)


def write_and_read(
    spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` into a new folder below ``path`` and return the written table.

    Cuts the lineage.  As no run writes over another's folder, results that an
    earlier job returned can still be read.
    """
    folder = f"{path}/run-{uuid.uuid4().hex}"
    write_table(df, folder, partition_by)
    back = spark.read.parquet(folder)
    return back.select(*df.columns)


def publish_table(
    spark: SparkSession, df: DataFrame, location: str, partition_by: Sequence[str] = (), few_values: bool = False
) -> DataFrame:
    """Write ``df`` as the new version of the table at ``location`` and return it.

    A version has a folder of its own.  It becomes the current one by a last, small
    file that names the folder and its number of rows, so readers see the old
    version whole until then and the new one from then on.
    """
    folder = f"{location}/version-{uuid.uuid4().hex}"
    write_table(df, folder, partition_by, few_values)
    table = spark.read.parquet(folder).select(*df.columns)
    pointer = spark.createDataFrame([(time.time_ns(), folder, table.count())], VERSION)
    pointer.coalesce(1).write.mode("append").parquet(f"{location}/versions")
    return table


VERSION = "published long, folder string, rows long"


def current_version(spark: SparkSession, location: str) -> str | None:
    """Folder of the table version published last, None before the first."""
    versions = f"{location}/versions"
    if not path_exists(spark, versions):
        return None
    last = spark.read.schema(VERSION).parquet(versions).orderBy("published", ascending=False).first()
    return last["folder"] if last else None


def current_table(spark: SparkSession, location: str, required: Sequence[str] = ()) -> DataFrame | None:
    """The table published last, or None where it lacks rows or ``required`` columns.

    Damaged and missing files count as missing rows; storage and permission errors
    are raised.
    """
    folder = current_version(spark, location)
    if folder is None or not path_exists(spark, folder):
        return None
    rows = spark.read.schema(VERSION).parquet(f"{location}/versions").where(F.col("folder") == folder).first()["rows"]
    # Any column will do to read the row counts that the files themselves hold.
    readable = spark.read.schema("_any string").option("ignoreCorruptFiles", True).parquet(folder)
    if readable.count() != rows:
        return None
    table = spark.read.parquet(folder)
    return table if all(c in table.columns for c in required) else None


CSV_FILE_ROWS = 500_000
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header row in each file.

    All values are quoted and quotes are doubled, so text keeps its quotes,
    backslashes, line breaks and outer spaces.  NULL and empty text look alike.
    One task reads a whole file, since quoted text may hold line breaks, so files
    have at most ``CSV_FILE_ROWS`` rows.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read what :func:`write_csv_table` wrote, typed by ``schema``."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def table_is_complete(spark: SparkSession, path: str, required: Sequence[str] = ()) -> bool:
    """True when ``path`` holds a committed, readable table with the required columns.

    A committed table has the ``_SUCCESS`` marker that Spark writes last; a
    run stopped halfway leaves none, so its partial files are never reused.
    """
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        return False
    columns = spark.read.parquet(path).columns
    return all(c in columns for c in required)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any file system Spark can read.

    Only a missing path counts as absent; any other error is raised, so a
    storage or permission fault never makes a table look new.
    """
    try:
        spark.read.format("binaryFile").load(path).schema
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
