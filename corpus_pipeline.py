"""Prepares the ``documents`` table for training, stage by stage.

Each stage takes what the one before has kept.  Its result is written as Parquet
to shared storage and read again, so a lost executor costs one stage at most.
Work tables go as soon as the next stage begins, and only the last result stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.bpe_stream import tokenizer_text
from demandcast.llm.frames import WHITE_SPACE, discard, read_documents, work_tables, written
from demandcast.llm.line_runs import drop_repeated_lines
from demandcast.llm.near_duplicates import near_duplicate_groups
from demandcast.llm.packing import pack_documents
from demandcast.llm.quality_rules import apply_quality_rules
from demandcast.llm.secret_scan import redact_secrets


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and the length of the new text."""
    length = F.length("text").cast(dict(docs.dtypes)["n_chars"])
    return changed.withColumn("n_chars", length).select(*docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for each row as ``doc_id``, and the given one as ``__id``.

    Where ids are missing or repeated, rows get numbers that rise with the given
    id, so the same copies count as the earliest.  The numbers are written, since a
    second count could deal them otherwise.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    docs = docs.withColumn("__id", F.col("doc_id"))
    if rows == ids:
        return docs
    rows = docs.withColumn("doc_id", F.monotonically_increasing_id())
    return written(rows.orderBy("__id", "doc_id").withColumn("doc_id", F.monotonically_increasing_id()), "numbered")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left: list[DataFrame] = []


def _tidy(stage: Stage, first: bool = False) -> Stage:
    """``stage``, which first deletes the work tables of stages before it, unless ``docs`` still reads them.

    The ``first`` stage begins a new run and leaves an earlier one alone, whose
    caller may still read its result.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if first:
            _left.clear()
        read = docs.inputFiles() if _left else []
        done = [t for t in _left if not any(t.work_folder in file for file in read)]
        discard(*done)
        _left[:] = [t for t in _left if t not in done]
        with work_tables() as tables:
            result = stage(spark, docs, data_dir)
        _left.extend(tables)
        return result

    return run_stage


@partial(_tidy, first=True)
def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules of their language and source."""
    return apply_quality_rules(docs, into="__quality").where("__quality.kept").select(*docs.columns)


@_tidy
def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes later copies of repeated passages, and documents that held nothing else.

    Rows count as documents of their own, whether their ids are NULL or repeated.
    """
    left = drop_repeated_lines(_numbered(docs)).where(
        (F.col("removed_lines") == 0) | (F.btrim("text", F.lit(WHITE_SPACE)) != "")
    )
    return _same_columns(left.withColumn("doc_id", F.col("__id")), docs)


@_tidy
def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates.

    Rows count as documents of their own, whether their ids are NULL or repeated.
    """
    rows = _numbered(docs)
    kept = rows.join(near_duplicate_groups(rows).where("kept").select("doc_id"), "doc_id", "left_semi")
    return kept.withColumn("doc_id", F.col("__id")).select(*docs.columns)


@_tidy
def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blanks out passwords and keys."""
    return _same_columns(redact_secrets(docs, tokenizer_text()), docs)


@_tidy
def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_documents(docs, tokenizer_text())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the packed pieces."""
    docs, before = read_documents(spark, data_dir), None
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
        if before is not None:
            discard(before)
        before = docs
    discard(*_left)
    _left.clear()
    return docs
