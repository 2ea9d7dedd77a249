"""Feature tables of the orders forecast: lag, rolling mean and calendar parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import FOREST_WEATHER
from demandcast.functions.calendar import is_weekend
from demandcast.operators import hourly as H
from demandcast.operators.series import chronological_split, lag_and_rolling_mean
from demandcast.plans.preparation import enriched_sales, hourly_orders_with_weather
from demandcast.session import output_path
from demandcast.sources.sinks import write_and_read

FOREST_FEATURES = (
    *FOREST_WEATHER,
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "orders_lag_1h",
    "orders_mean_24h",
)


def orders_features(
    hourly: DataFrame, include_current: bool = True, by: tuple[str, ...] = ()
) -> DataFrame:
    """Hourly orders with previous-row orders, a 24-row mean and calendar parts.

    Rows without a lag or a full 24-row window (the first rows of each
    series) are dropped; NULL weather stays NULL.
    """
    rolled = lag_and_rolling_mean(
        hourly,
        "hour_ts",
        "orders",
        "orders_lag_1h",
        "orders_mean_24h",
        n=24,
        include_current=include_current,
        by=by,
    ).filter(F.col("orders_lag_1h").isNotNull() & F.col("orders_mean_24h").isNotNull())
    ts = F.col("hour_ts")
    return rolled.select(
        *by,
        "hour_ts",
        *FOREST_WEATHER,
        F.hour(ts).alias("hour_of_day"),
        F.weekday(ts).alias("day_of_week"),
        is_weekend(ts).alias("is_weekend"),
        "orders_lag_1h",
        "orders_mean_24h",
        "orders",
    )


def forest_input_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the orders forecast, one row per hour from the 24th on.

    Reads the written hourly orders table, so the row-ordered steps scan a
    table of hours rather than re-aggregating the sales lines.
    """
    return orders_features(hourly_orders_with_weather(spark, data_dir))


def orders_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest fifth of the feature hours is 'test', the rest 'train'."""
    features = forest_input_features(spark, data_dir)
    return chronological_split(features, "hour_ts").select("hour_ts", "split")


def written_orders_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-shop hourly orders table, written once and read back."""
    return write_and_read(
        spark,
        H.hourly_orders_by_store(enriched_sales(spark, data_dir)),
        output_path(spark, data_dir, "hourly/orders_by_store"),
    )


def rolling_store_orders(by_store: DataFrame) -> DataFrame:
    """Per-shop previous-row orders and 24-row mean; each shop's first 23 rows dropped."""
    rolled = lag_and_rolling_mean(
        by_store, "hour_ts", "orders", "orders_lag_1h", "orders_mean_24h", n=24, by=["store_id"]
    ).filter(F.col("orders_lag_1h").isNotNull() & F.col("orders_mean_24h").isNotNull())
    return rolled.select("store_id", "hour_ts", "orders", "orders_lag_1h", "orders_mean_24h")


def store_rolling_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-shop hourly orders with previous-row orders and a 24-row mean."""
    return rolling_store_orders(written_orders_by_store(spark, data_dir))
