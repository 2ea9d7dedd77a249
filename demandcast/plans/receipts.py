"""Jobs on receipts and on the history of weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import WEATHER
from demandcast.operators.baskets import baskets, pair_lift
from demandcast.operators.readings import newest_readings, reading_versions
from demandcast.plans.preparation import landed_sales
from demandcast.session import output_path
from demandcast.sources.sinks import publish_table, write_and_read
from demandcast.sources.tables import read_receipt_lines, read_sales, read_weather_readings


# Lines that one task brings together with their receipts; more lines make more tasks, not larger ones.
LINES_PER_TASK = 1_000_000


def receipts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct receipts per hour with the hour's newest weather reading.

    Each line counts once however often it was delivered.  A receipt with lines
    in two hours counts in both.
    """
    receipts = read_receipt_lines(spark, data_dir).where(F.col("transaction_id").isNotNull())
    tasks = 1 + (read_sales(spark, data_dir).count() + receipts.count()) // LINES_PER_TASK
    # All rows of a line, sold or paid, meet once; Spark keeps a number of tasks that is given.
    lines = (
        landed_sales(spark, data_dir)
        .select("transaction_id", "hour_ts")
        .unionByName(receipts, allowMissingColumns=True)
        .repartition(tasks, "transaction_id")
        .groupBy("transaction_id")
        .agg(F.max("hour_ts").alias("hour_ts"), F.max("receipt_id").alias("receipt_id"))
        .where(F.col("hour_ts").isNotNull())
    )
    paid = lines.repartition(tasks, "hour_ts", "receipt_id").groupBy("hour_ts", "receipt_id").agg(F.count(F.lit(1)).alias("n"))
    hours = paid.groupBy("hour_ts").agg(
        F.count("receipt_id").alias("receipts"),
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("receipt_id").isNull(), F.col("n")).otherwise(0)).alias("lines_without_receipt"),
    )
    weather = newest_readings(read_weather_readings(spark, data_dir))
    return hours.join(weather, "hour_ts", "left").select(
        "hour_ts", "receipts", "lines", "lines_without_receipt", *WEATHER
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on the same receipt, and how much more often than by chance."""
    found = baskets(read_sales(spark, data_dir), read_receipt_lines(spark, data_dir))
    return pair_lift(write_and_read(spark, found, output_path(spark, data_dir, "receipts/baskets")))


def weather_reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all versions of each hour's weather with the time each was current."""
    versions = reading_versions(read_weather_readings(spark, data_dir))
    return publish_table(spark, versions, output_path(spark, data_dir, "weather/history"))
