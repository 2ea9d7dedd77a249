"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space, as trimmed and split on by every operator on words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
# Keys of 8 bytes that every executor can hold.
MOST_SENT = 6_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir`` (one file or a folder of part files)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the storage that the driver and all executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back.

    Cuts the lineage: later stages read files that outlive any executor, and
    work with random or costly steps behind it is done once.  Shuffle files behind
    the table go as soon as it is written, not when the driver next collects garbage.
    """
    spark = df.sparkSession
    folder = shared_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(folder)
    table.work_folder = folder
    for tables in _collecting:
        tables.append(table)
    return table


_collecting: list[list[DataFrame]] = []


@contextmanager
def work_tables() -> Iterator[list[DataFrame]]:
    """Collects the tables that :func:`written` makes inside the block."""
    tables: list[DataFrame] = []
    _collecting.append(tables)
    try:
        yield tables
    finally:
        _collecting.remove(tables)


def discard(*tables: DataFrame) -> None:
    """Deletes tables made by :func:`written` that no later step reads."""
    for table in tables:
        jvm = table.sparkSession._jvm
        path = jvm.org.apache.hadoop.fs.Path(table.work_folder)
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words of a text between runs of ASCII white space; none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE_RUN)
    )
