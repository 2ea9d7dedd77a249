"""Parquet inputs: till lines, the hourly weather export and what-if scenarios.

Each reader projects the declared columns in a fixed order, so Catalyst
prunes everything else at the scan and a changed file layout fails early.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import (
    READING_SCHEMA,
    RECEIPT_SCHEMA,
    SALES_SCHEMA,
    SCENARIO_SCHEMA,
    WEATHER_EXPORT_SCHEMA,
)

# Column that names the file a row came from.
FILE = "_file"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def _typed(df: DataFrame, schema, *others: str) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise KeyError(f"input lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields] + list(others))


def read_files(spark: SparkSession, files: list[str], schema) -> DataFrame:
    """Rows of the named Parquet files with the columns of ``schema`` and their ``file``."""
    raw = spark.read.option("mergeSchema", True).parquet(*files).withColumn(FILE, F.col("_metadata.file_path"))
    return _typed(raw, schema, FILE)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw till lines (``shop_sales``), eleven typed columns."""
    return _typed(spark.read.parquet(table_path(data_dir, "shop_sales")), SALES_SCHEMA)


def read_weather_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw hourly weather export (``weather_hourly``) with its own headers."""
    return _typed(
        spark.read.parquet(table_path(data_dir, "weather_hourly")), WEATHER_EXPORT_SCHEMA
    )


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The what-if scenarios to score (``what_if_scenarios``)."""
    return _typed(
        spark.read.parquet(table_path(data_dir, "what_if_scenarios")), SCENARIO_SCHEMA
    )


def read_receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which receipt each till line was paid on (``receipt_lines``)."""
    return _typed(spark.read.parquet(table_path(data_dir, "receipt_lines")), RECEIPT_SCHEMA)


def read_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All exported weather readings, revisions included (``weather_exports``)."""
    return _typed(spark.read.parquet(table_path(data_dir, "weather_exports")), READING_SCHEMA)
