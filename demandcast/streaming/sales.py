"""Sales lines as a stream: enrichment and running hourly aggregates.

Till exports land as Parquet files in a folder; each micro-batch takes the
new files.  The weather table is static and joined to every batch.

* Enriched rows are written by ``foreachBatch`` into a partition named by
  the batch id, replaced whole when a batch is replayed after a restart, so
  every line is written exactly once.
* Running aggregates are stateful streaming aggregations in update mode
  without a watermark: late lines for old hours still count.  Each batch's
  updated groups are appended to a change log (again one partition per
  batch id); the current table is the latest row of every key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.columns import CALENDAR, CORE_CATEGORIES, ENRICHED_COLUMNS, SALES_SCHEMA, WEATHER
from demandcast.functions.calendar import calendar_parts
from demandcast.operators.enrich import join_weather
from demandcast.operators.landing import land_sales
from demandcast.operators.reports import rank_within
from demandcast.sources.sinks import path_exists

BATCH = "_batch"
FILES_PER_BATCH = 1000


def sales_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Till lines arriving as Parquet files in the folders or files that match ``path``.

    Each micro-batch takes at most ``files_per_batch`` new files.
    """
    return (
        spark.readStream.schema(SALES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _static_weather(weather: DataFrame) -> DataFrame:
    return weather.select("hour_ts", *WEATHER)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the batch's own partition, so a replayed batch never duplicates rows."""
    (
        df.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _run(stream: DataFrame, handler: Callable, checkpoint: str, mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_batches(spark: SparkSession, path: str, columns: Sequence[str], schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*columns)


def stream_enrich(
    spark: SparkSession, stream: DataFrame, weather: DataFrame, out: str, quarantine: str, checkpoint: str
) -> DataFrame:
    """Enrich every streamed line with its hour's weather; quarantine invalid lines.

    Returns the written enriched table.
    """
    right = _static_weather(weather)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed = land_sales(batch)
        _write_batch(join_weather(landed.valid, right), out, batch_id)
        _write_batch(landed.quarantine, quarantine, batch_id)

    _run(stream, handle, checkpoint)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA.fields)
    schema += ", sold_at timestamp_ntz, hour_ts timestamp_ntz, " + ", ".join(
        f"{w} double" for w in WEATHER
    )
    return _read_batches(spark, out, ENRICHED_COLUMNS, schema)


def _run_changelog(stream_agg: DataFrame, path: str, checkpoint: str) -> None:
    _run(stream_agg, lambda batch, bid: _write_batch(batch, path, bid), checkpoint, "update")


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Current value of every key: its row from the latest batch of the change log."""
    log = _read_batches(spark, path, [], schema) if not path_exists(spark, path) else spark.read.parquet(path)
    if BATCH not in log.columns:
        return log
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return log.withColumn("_n", F.row_number().over(newest)).filter("_n = 1").drop("_n", BATCH)


def _enriched_stream(stream: DataFrame, weather: DataFrame) -> DataFrame:
    return join_weather(land_sales(stream).valid, weather)


def _weather_means():
    return [F.avg(F.col(w)).alias(w) for w in WEATHER]


_WEATHER_SCHEMA = ", ".join(f"{w} double" for w in WEATHER)


def stream_hourly_orders(
    spark: SparkSession, stream: DataFrame, weather: DataFrame, log: str, checkpoint: str
) -> DataFrame:
    """Running orders per hour with mean weather."""
    agg = (
        _enriched_stream(stream, weather)
        .groupBy("hour_ts")
        .agg(F.count("transaction_id").alias("orders"), *_weather_means())
    )
    _run_changelog(agg, log, checkpoint)
    schema = f"hour_ts timestamp_ntz, orders bigint, {_WEATHER_SCHEMA}"
    return latest_rows(spark, log, ["hour_ts"], schema).select("hour_ts", "orders", *WEATHER)


def stream_hourly_category_demand(
    spark: SparkSession, stream: DataFrame, weather: DataFrame, log: str, checkpoint: str
) -> DataFrame:
    """Running demand per hour and category with mean weather and calendar parts."""
    agg = (
        _enriched_stream(stream, weather)
        .filter(F.col("product_category").isNotNull())
        .groupBy("hour_ts", "product_category")
        .agg(F.count("product_id").alias("demand"), *_weather_means())
    )
    _run_changelog(agg, log, checkpoint)
    schema = f"hour_ts timestamp_ntz, product_category string, demand bigint, {_WEATHER_SCHEMA}"
    current = latest_rows(spark, log, ["hour_ts", "product_category"], schema)
    return current.select("hour_ts", "product_category", "demand", *WEATHER).withColumns(
        calendar_parts(F.col("hour_ts"))
    ).select("hour_ts", "product_category", "demand", *WEATHER, *CALENDAR)


def stream_hourly_variety(
    spark: SparkSession, stream: DataFrame, weather: DataFrame, log: str, checkpoint: str
) -> DataFrame:
    """Running distinct products per date, hour and category.

    The state of each group keeps its set of product names, so a name seen
    again in a later micro-batch does not raise the count.
    """
    enriched = _enriched_stream(stream, weather).filter(F.col("product_category").isNotNull())
    agg = enriched.groupBy(
        F.to_date("hour_ts").alias("sale_date"),
        F.hour("hour_ts").alias("hour_of_day"),
        "product_category",
    ).agg(F.collect_set("product_detail").alias("_names"), *_weather_means())
    _run_changelog(agg.withColumn("variety", F.size("_names").cast("bigint")).drop("_names"), log, checkpoint)
    schema = (
        "sale_date date, hour_of_day int, product_category string, "
        f"{_WEATHER_SCHEMA}, variety bigint"
    )
    current = latest_rows(spark, log, ["sale_date", "hour_of_day", "product_category"], schema)
    return current.select("sale_date", "hour_of_day", "product_category", "variety", *WEATHER)


def stream_top_products(
    spark: SparkSession, stream: DataFrame, weather: DataFrame, log: str, checkpoint: str, k: int = 5
) -> DataFrame:
    """Running top ``k`` products per core category, from running per-product counts."""
    agg = (
        _enriched_stream(stream, weather)
        .filter(F.col("product_category").isin(*CORE_CATEGORIES) & F.col("product_detail").isNotNull())
        .groupBy("product_category", "product_detail")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    _run_changelog(agg, log, checkpoint)
    schema = "product_category string, product_detail string, sales bigint"
    counts = latest_rows(spark, log, ["product_category", "product_detail"], schema)
    ranked = rank_within(counts, ["product_category"], "sales", "product_detail", k)
    return ranked.select("product_category", "rank", "product_detail", "sales")


def stream_weather_coverage(
    spark: SparkSession, stream: DataFrame, weather: DataFrame, log: str, checkpoint: str
) -> DataFrame:
    """Running count of valid lines per hour that has no weather row."""
    hours = weather.select("hour_ts").distinct().withColumn("_has_weather", F.lit(True))
    misses = (
        land_sales(stream)
        .valid.join(hours, "hour_ts", "left")
        .filter(F.col("_has_weather").isNull())
        .groupBy("hour_ts")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    _run_changelog(misses, log, checkpoint)
    return latest_rows(spark, log, ["hour_ts"], "hour_ts timestamp_ntz, lines bigint").select(
        "hour_ts", "lines"
    )
