"""Jobs producing the hourly demand and variety tables and calendar reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import CORE_CATEGORIES, WEATHER
from demandcast.operators import hour_counts as C
from demandcast.operators import hourly as H
from demandcast.operators import reports as R
from demandcast.plans.preparation import enriched_sales, landed_sales, landed_weather
from demandcast.plans.preparation import hourly_orders_with_weather as _hourly_orders
from demandcast.plans.preparation import orders_per_hour


def hourly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per hour and category with mean weather and calendar parts."""
    counts = C.line_counts(landed_sales(spark, data_dir), C.CATEGORY)
    return C.demand_per_category(counts, landed_weather(spark, data_dir))


def hourly_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour features: unweighted mean of the category groups' weather means."""
    return H.hourly_weather_features(hourly_category_counts(spark, data_dir))


def demand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled hour x category demand with the hour's features, long form."""
    return H.demand_table(hourly_category_counts(spark, data_dir))


def hourly_category_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per date, hour of day and category with mean weather."""
    counts = C.line_counts(landed_sales(spark, data_dir))
    return C.variety_per_category(counts, landed_weather(spark, data_dir))


def variety_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core-category variety per hour with weather and time-of-day features."""
    return H.variety_table(hourly_category_variety(spark, data_dir))


def variety_pivot_weather_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variety pivot keyed on date, hour and the five weather means of each category's lines."""
    return H.variety_pivot_weather_key(H.hourly_category_variety(enriched_sales(spark, data_dir)))


def hourly_orders_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per shop and hour with mean weather."""
    return H.hourly_orders_by_store(enriched_sales(spark, data_dir))


def weekend_weekday_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean orders per hour of day, weekend against weekday."""
    return R.weekend_weekday_orders(orders_per_hour(spark, data_dir))


def monthly_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand and active hours per month and category."""
    return R.monthly_category_demand(hourly_category_counts(spark, data_dir))


def weather_band_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly demand per category in 5-degree temperature bands."""
    return R.weather_band_demand(demand_table(spark, data_dir))


def rainy_hour_demand_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand per category in rainy against dry hours."""
    return R.rainy_hour_demand_lift(demand_table(spark, data_dir))


def daypart_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category in the demand of each part of the day."""
    return R.daypart_category_mix(hourly_category_counts(spark, data_dir))


def hourly_orders_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest rows of the written hourly orders table."""
    return R.preview(_hourly_orders(spark, data_dir), "hour_ts", 5)


def approx_hourly_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct products per date, hour of day and category."""
    return C.approx_variety_per_category(landed_sales(spark, data_dir), landed_weather(spark, data_dir))


def revenue_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per shop and hour with the hour's mean weather.

    Each till line counts once however often it was delivered, and weather is
    averaged per hour before it is joined, so repeats never raise revenue.
    """
    price = F.when(~F.isnan("unit_price"), F.col("unit_price"))
    revenue = (
        landed_sales(spark, data_dir)
        .dropDuplicates(["transaction_id"])
        .groupBy("store_id", "hour_ts")
        .agg(
            F.sum(F.col("transaction_qty") * price).alias("revenue"),
            F.count_if(price.isNull()).alias("unpriced_lines"),
        )
    )
    weather = landed_weather(spark, data_dir).groupBy("hour_ts").agg(*(F.avg(w).alias(w) for w in WEATHER))
    return revenue.join(weather, "hour_ts", "left").select(
        "store_id", "hour_ts", "revenue", "unpriced_lines", *WEATHER
    )


def unit_demand_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per hour and category next to the line count that the demand models use."""
    units = (
        landed_sales(spark, data_dir)
        .dropDuplicates(["transaction_id"])
        .groupBy("hour_ts", "product_category")
        .agg(F.sum("transaction_qty").alias("units"))
    )
    return (
        hourly_category_counts(spark, data_dir)
        .select("hour_ts", "product_category", "demand")
        .join(units, ["hour_ts", "product_category"], "left")
        .select("hour_ts", "product_category", "units", "demand")
    )


def store_category_demand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each core category in a shop's hourly demand, next to its share across the chain."""
    counted = enriched_sales(spark, data_dir).where(
        "hour_ts IS NOT NULL AND product_category IS NOT NULL AND product_id IS NOT NULL"
    )
    core = [
        F.count_if(F.col("product_category") == c).alias(f"core_{i}") for i, c in enumerate(CORE_CATEGORIES)
    ]
    shops = counted.groupBy("store_id", "hour_ts").agg(F.count(F.lit(1)).alias("total"), *core)
    sums = [F.sum(c).alias(f"chain_{c}") for c in ("total", *(f"core_{i}" for i in range(len(CORE_CATEGORIES))))]
    chain = shops.groupBy("hour_ts").agg(*sums)
    rows = F.array(
        *(
            F.struct(
                F.lit(c).alias("product_category"),
                F.col(f"core_{i}").alias("demand"),
                (F.col(f"core_{i}") / F.col("total")).alias("share"),
                (F.col(f"chain_core_{i}") / F.col("chain_total")).alias("chain_share"),
            )
            for i, c in enumerate(CORE_CATEGORIES)
        )
    )
    return shops.join(chain, "hour_ts").select("store_id", "hour_ts", F.inline(rows))
