"""Jobs on products: repaired descriptions and the effect of the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators.copies import one_row_per_id
from demandcast.operators.landing import land_sales
from demandcast.operators.products import ProductNames, product_names, weather_effects, with_product_names
from demandcast.plans.preparation import landed_sales, landed_weather
from demandcast.session import output_path
from demandcast.sources.sinks import publish_table, write_and_read, write_table
from demandcast.sources.tables import read_sales


def repair_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each valid line once, with one category, type and name per product.

    Spellings, Unicode forms and gaps otherwise split a product's demand.  The
    product table is written too, and lines that do not parse go to quarantine.
    """
    sales = read_sales(spark, data_dir)
    landed = land_sales(sales)
    write_table(landed.quarantine, output_path(spark, data_dir, "quarantine/sales_lines"))
    lines = one_row_per_id(landed.valid, output_path(spark, data_dir, "repaired/repeated_ids"), sales)
    found = product_names(lines)
    # As files, both tables have a known size, by which Spark chooses how to join them.
    names = ProductNames(
        publish_table(spark, found.products, output_path(spark, data_dir, "products/descriptions")),
        write_and_read(spark, found.ids, output_path(spark, data_dir, "products/ids_by_name")),
    )
    return publish_table(spark, with_product_names(lines, names), output_path(spark, data_dir, "repaired/sales_lines"))


def product_weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each product's hourly sales move with each weather value, season and time of day aside."""
    lines = landed_sales(spark, data_dir).select("transaction_id", "product_id", "hour_ts").dropDuplicates(["transaction_id"])
    sold = lines.groupBy("product_id", "hour_ts").agg(F.count("*").alias("lines"))
    sold = write_and_read(spark, sold, output_path(spark, data_dir, "products/hourly_sales"))
    return weather_effects(sold, landed_weather(spark, data_dir))
