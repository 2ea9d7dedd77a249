"""Jobs producing data-quality checks and popularity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.operators import quality as Q
from demandcast.operators import reports as R
from demandcast.plans.preparation import enriched_sales, landed_sales, landed_weather
from demandcast.sources.tables import read_sales, read_weather_export


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the raw till lines, one row per check."""
    return Q.sales_quality(read_sales(spark, data_dir))


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the weather export, one row per check."""
    return Q.weather_quality(read_weather_export(spark, data_dir))


def weather_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with valid sales but no weather row, with their line counts."""
    return Q.weather_join_misses(landed_sales(spark, data_dir), landed_weather(spark, data_dir))


def repeated_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather hours exported more than once and the join rows they add."""
    return Q.repeated_weather_hours(
        landed_sales(spark, data_dir), landed_weather(spark, data_dir)
    )


def category_spelling_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category spellings that differ only in case or surrounding spaces."""
    return Q.category_spelling_clashes(read_sales(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most sold products in each core category."""
    return R.top_products(enriched_sales(spark, data_dir))


def store_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most sold products per shop and core category."""
    return R.top_products(enriched_sales(spark, data_dir), by=("store_id",))


def product_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold lines per product within each category."""
    return R.product_frequency(enriched_sales(spark, data_dir))


def category_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, Pearson correlations of temperature, rain and cloud cover."""
    return R.category_weather_corr(enriched_sales(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated five most sold products per core category."""
    return R.approx_top_products(enriched_sales(spark, data_dir))
