"""Landing, enrichment and the hourly orders table.

Each job takes a session and the folder holding ``shop_sales``,
``weather_hourly`` and ``what_if_scenarios`` and returns a DataFrame.
Jobs whose product is a stored table write it under the session's output
folder (see ``demandcast.session``) and return the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import hour_counts
from demandcast.operators.enrich import join_weather
from demandcast.operators.landing import dedupe_sales, land_sales, land_weather
from demandcast.columns import ENRICHED_COLUMNS, SALES_COLUMNS
from demandcast.session import output_path
from demandcast.sources.sinks import (
    can_stay_in_place,
    current_table,
    publish_table,
    write_and_read,
    write_table,
)
from demandcast.sources.tables import read_sales, read_weather_export

# Session setting: when "true", jobs read the tables that ``land_sales_lines``
# and ``enrich_sales_with_weather`` wrote instead of parsing and joining the raw
# inputs again.  The refresh job turns it on after writing those tables.
REUSE_ENRICHED_CONF = "demandcast.enriched.reuse"


def _stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The table ``name`` written last, if stored tables are to be read and it is complete."""
    if spark.conf.get(REUSE_ENRICHED_CONF, "false") != "true":
        return None
    return current_table(spark, output_path(spark, data_dir, name))


def landed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales lines, parsed from the raw input or read from the landed table."""
    table = _stored(spark, data_dir, "landed/sales_lines")
    if table is not None:
        return table.select(*SALES_COLUMNS, "sold_at", "hour_ts")
    return land_sales(read_sales(spark, data_dir)).valid


def landed_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_weather(read_weather_export(spark, data_dir)).valid


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales lines with the weather of their hour.

    Joined from the raw inputs, or, when ``demandcast.enriched.reuse`` is
    on and a committed enriched table exists, read from that table.
    """
    table = _stored(spark, data_dir, "enriched/sales")
    if table is not None:
        return table.select(*ENRICHED_COLUMNS)
    return join_weather(landed_sales(spark, data_dir), landed_weather(spark, data_dir))


def _published_by_day(spark: SparkSession, data_dir: str, lines: DataFrame, name: str) -> DataFrame:
    """Publish ``lines`` of the sales table, partitioned by sale date."""
    in_place = can_stay_in_place(read_sales(spark, data_dir).select("transaction_date"))
    partitioned = lines.withColumn("sale_date", F.to_date("hour_ts"))
    location = output_path(spark, data_dir, name)
    return publish_table(spark, partitioned, location, ["sale_date"], few_values=in_place).select(*lines.columns)


def land_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed valid till lines and quarantine the rest; return the landed lines.

    The landed table is partitioned by sale date so later jobs prune by day.
    """
    landed = land_sales(read_sales(spark, data_dir))
    write_table(landed.quarantine, output_path(spark, data_dir, "quarantine/sales_lines"))
    return _published_by_day(spark, data_dir, landed.valid, "landed/sales_lines")


def land_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed, renamed weather hours and quarantine rows that do not parse."""
    landed = land_weather(read_weather_export(spark, data_dir))
    write_table(landed.quarantine, output_path(spark, data_dir, "quarantine/weather_hours"))
    return publish_table(
        spark, landed.valid, output_path(spark, data_dir, "landed/weather_hours")
    )


def enrich_sales_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched transaction table, partitioned by sale date."""
    return _published_by_day(spark, data_dir, enriched_sales(spark, data_dir), "enriched/sales")


def orders_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per hour across all shops with the hour's mean weather."""
    counts = hour_counts.line_counts(landed_sales(spark, data_dir), ["hour_ts"])
    return hour_counts.orders_per_hour(counts, landed_weather(spark, data_dir))


def hourly_orders_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return orders per hour with the hour's mean weather."""
    return publish_table(
        spark, orders_per_hour(spark, data_dir), output_path(spark, data_dir, "hourly/orders")
    )


def dedupe_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one copy of every repeated till line."""
    deduped = dedupe_sales(read_sales(spark, data_dir), output_path(spark, data_dir, "landed/repeated_ids"))
    return write_and_read(spark, deduped, output_path(spark, data_dir, "landed/sales_deduped"))
