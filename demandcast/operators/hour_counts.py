"""Hourly tables from counts of lines, with the weather joined after counting.

All lines of an hour share its weather, so lines are first counted per hour and
the few counts meet the few weather hours.  A line counts once for each weather
row of its hour, as in the enriched table, and once where the hour has none.
Counts of different deliveries can be added up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import WEATHER
from demandcast.functions.calendar import calendar_parts

CATEGORY = ("hour_ts", "product_category")
PRODUCT = (*CATEGORY, "product_detail")


def line_counts(lines: DataFrame, keys: Sequence[str] = PRODUCT) -> DataFrame:
    """``lines`` (with a transaction id) and ``sold`` (with a product id) per key."""
    return (
        lines.filter(F.col("hour_ts").isNotNull())
        .groupBy(*keys)
        .agg(F.count("transaction_id").alias("lines"), F.count("product_id").alias("sold"))
    )


def hour_weather(weather: DataFrame) -> DataFrame:
    """One row per weather hour: its number of ``readings`` and their means."""
    return weather.groupBy("hour_ts").agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(w).alias(w) for w in WEATHER]
    )


def _with_weather(counts: DataFrame, weather: DataFrame) -> DataFrame:
    joined = counts.join(hour_weather(weather), "hour_ts", "left")
    return joined.withColumn("readings", F.coalesce("readings", F.lit(1)))


def orders_per_hour(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Orders per hour across all shops, with the hour's mean weather."""
    hours = counts.groupBy("hour_ts").agg(F.sum("lines").alias("lines"))
    return _with_weather(hours, weather).select(
        "hour_ts", (F.col("lines") * F.col("readings")).alias("orders"), *WEATHER
    )


def demand_per_category(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Demand per hour and category spelling, with mean weather and calendar parts."""
    groups = counts.filter(F.col("product_category").isNotNull()).groupBy(*CATEGORY).agg(F.sum("sold").alias("sold"))
    return (
        _with_weather(groups, weather)
        .select(*CATEGORY, (F.col("sold") * F.col("readings")).alias("demand"), *WEATHER)
        .withColumns(calendar_parts(F.col("hour_ts")))
    )


def approx_variety_per_category(lines: DataFrame, weather: DataFrame, rsd: float = 0.05) -> DataFrame:
    """As :func:`variety_per_category`, from lines, with sketches in place of sets of names.

    No estimate exceeds the group's number of names.
    """
    estimate = F.least(F.approx_count_distinct("product_detail", rsd), F.count("product_detail"))
    groups = (
        lines.where(F.col("hour_ts").isNotNull() & F.col("product_category").isNotNull())
        .groupBy(*CATEGORY)
        .agg(estimate.cast("bigint").alias("approx_variety"))
    )
    return _with_weather(groups, weather).select(
        F.to_date("hour_ts").alias("sale_date"),
        F.hour("hour_ts").alias("hour_of_day"),
        "product_category",
        "approx_variety",
        *WEATHER,
    )


def variety_per_category(counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Distinct product names per date, hour of day and category, with mean weather."""
    groups = (
        counts.filter(F.col("product_category").isNotNull())
        .groupBy(*CATEGORY)
        .agg(F.count_distinct("product_detail").alias("variety"))
    )
    return _with_weather(groups, weather).select(
        F.to_date("hour_ts").alias("sale_date"),
        F.hour("hour_ts").alias("hour_of_day"),
        "product_category",
        "variety",
        *WEATHER,
    )
