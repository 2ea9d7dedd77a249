"""Streaming jobs over a folder holding the sales table, with static weather.

State and outputs live under the session's output folder, so a rerun
resumes from the checkpoint instead of reprocessing lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.plans.preparation import landed_weather
from demandcast.session import output_path
from demandcast.streaming import sales as S

# As a pattern, since a stream takes a single file only by pattern; a folder of
# part files matches as well.
SALES_TABLE = "{shop_sales.parquet}"


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    base = output_path(spark, data_dir, f"streams/{name}")
    return f"{base}/table", f"{base}/checkpoint"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.sales_stream(spark, f"{data_dir}/{SALES_TABLE}")


def stream_enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched lines written exactly once from the sales stream."""
    table, checkpoint = _paths(spark, data_dir, "enriched")
    quarantine = output_path(spark, data_dir, "streams/enriched/quarantine")
    return S.stream_enrich(
        spark, _stream(spark, data_dir), landed_weather(spark, data_dir), table, quarantine, checkpoint
    )


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hourly orders with weather from the sales stream."""
    log, checkpoint = _paths(spark, data_dir, "hourly_orders")
    return S.stream_hourly_orders(
        spark, _stream(spark, data_dir), landed_weather(spark, data_dir), log, checkpoint
    )


def stream_hourly_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running demand per hour and category from the sales stream."""
    log, checkpoint = _paths(spark, data_dir, "hourly_category_demand")
    return S.stream_hourly_category_demand(
        spark, _stream(spark, data_dir), landed_weather(spark, data_dir), log, checkpoint
    )


def stream_hourly_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct products per date, hour and category from the sales stream."""
    log, checkpoint = _paths(spark, data_dir, "hourly_variety")
    return S.stream_hourly_variety(
        spark, _stream(spark, data_dir), landed_weather(spark, data_dir), log, checkpoint
    )


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running five most sold products per core category from the sales stream."""
    log, checkpoint = _paths(spark, data_dir, "top_products")
    return S.stream_top_products(
        spark, _stream(spark, data_dir), landed_weather(spark, data_dir), log, checkpoint
    )


def stream_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of streamed lines per hour without weather."""
    log, checkpoint = _paths(spark, data_dir, "weather_coverage")
    return S.stream_weather_coverage(
        spark, _stream(spark, data_dir), landed_weather(spark, data_dir), log, checkpoint
    )
