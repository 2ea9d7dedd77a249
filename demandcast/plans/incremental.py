"""Jobs that take their input in arrival batches and keep tables current.

Each run applies the files that its input table gained since the last run
and records them, so new deliveries are merged without reading old ones
again and a stopped run resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import (
    ENRICHED_COLUMNS,
    LANDED_SALES_COLUMNS,
    SALES_COLUMNS,
    WEATHER,
    WEATHER_EXPORT_SCHEMA,
)
from demandcast.operators.enrich import join_weather
from demandcast.operators.copies import one_row_per_id
from demandcast.operators.landing import land_sales, parsed_weather_columns, weather_row_is_valid
from demandcast.operators.merge import (
    ARRIVAL_ROW,
    add_by_key,
    commit_batch,
    merge_batch,
    new_deliveries,
    replace_by_key,
)
from demandcast.plans.preparation import landed_weather
from demandcast.session import output_path
from demandcast.sources.tables import table_path

# Buckets of the transaction id that partition the merged sales table.
ID_BUCKETS = 16


def _write_quarantine(rows: DataFrame, path: str, batch: int) -> None:
    rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch").parquet(path)


def merge_sales_batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge arrival batches of till lines into the landed table by transaction id."""
    base = output_path(spark, data_dir, "deliveries/sales_upsert")
    table, log = f"{base}/table", f"{base}/applied"
    for b, source in new_deliveries(spark, table_path(data_dir, "shop_sales"), log):
        rows = source.select(*SALES_COLUMNS)
        landed = land_sales(rows)
        _write_quarantine(landed.quarantine, f"{base}/quarantine", b)
        updates = one_row_per_id(landed.valid, f"{base}/repeated_ids", rows).withColumn(
            "id_bucket", F.pmod(F.xxhash64("transaction_id"), F.lit(ID_BUCKETS)).cast("int")
        )
        merge_batch(spark, table, f"{base}/staging/batch={b}", updates, "id_bucket",
                    replace_by_key(["transaction_id"]), few_values=True)
        commit_batch(spark, log, b)
    return spark.read.parquet(table).select(*LANDED_SALES_COLUMNS)


def incremental_hourly_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly orders kept current batch by batch; only touched months are rewritten.

    The stored table keeps per-hour sums and counts, so a late line adds to
    its hour exactly; means are derived when the table is read.
    """
    base = output_path(spark, data_dir, "deliveries/hourly_orders")
    table, log = f"{base}/table", f"{base}/applied"
    weather = landed_weather(spark, data_dir)
    sums = [c for w in WEATHER for c in (f"sum_{w}", f"n_{w}")]
    for b, source in new_deliveries(spark, table_path(data_dir, "shop_sales"), log):
        rows = source.select(*SALES_COLUMNS)
        enriched = join_weather(land_sales(rows).valid, weather)
        updates = (
            enriched.groupBy("hour_ts")
            .agg(
                F.count("transaction_id").alias("orders"),
                *[x for w in WEATHER for x in (F.sum(w).alias(f"sum_{w}"), F.count(w).alias(f"n_{w}"))],
            )
            .withColumn("month_key", F.date_format("hour_ts", "yyyyMM"))
        )
        merge_batch(spark, table, f"{base}/staging/batch={b}", updates, "month_key",
                    add_by_key(["hour_ts"], ["orders", *sums]))
        commit_batch(spark, log, b)
    stored = spark.read.parquet(table)
    return stored.select(
        "hour_ts",
        F.col("orders").cast("bigint").alias("orders"),
        *[(F.col(f"sum_{w}") / F.when(F.col(f"n_{w}") > 0, F.col(f"n_{w}"))).alias(w) for w in WEATHER],
    )


def weather_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather hours where a later export row of an hour replaces the earlier reading.

    The export arrives in files; within a delivery the last row of an hour
    wins, and each batch replaces the stored reading of the hours it holds.
    Rows that do not parse are quarantined.
    """
    base = output_path(spark, data_dir, "deliveries/weather_upsert")
    table, log = f"{base}/table", f"{base}/applied"
    ok = weather_row_is_valid()
    for b, source in new_deliveries(spark, table_path(data_dir, "weather_hourly"), log):
        export_columns = [f.name for f in WEATHER_EXPORT_SCHEMA.fields]
        _write_quarantine(source.filter(~ok).select(*export_columns), f"{base}/quarantine", b)
        parsed = source.filter(ok).select(F.col(ARRIVAL_ROW).alias("_order"), *parsed_weather_columns())
        latest = parsed.groupBy("hour_ts").agg(F.max_by(F.struct(*WEATHER), "_order").alias("r"))
        updates = latest.select("hour_ts", *[F.col(f"r.{w}").alias(w) for w in WEATHER]).withColumn(
            "day_key", F.date_format("hour_ts", "yyyyMMdd")
        )
        merge_batch(spark, table, f"{base}/staging/batch={b}", updates, "day_key",
                    replace_by_key(["hour_ts"]))
        commit_batch(spark, log, b)
    return spark.read.parquet(table).select("hour_ts", *WEATHER)


def resume_enrichment_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich arrival batches one by one; a stopped run skips batches already written.

    Each batch is written to its own partition and then recorded; a replay
    replaces the partition, so no line is lost or written twice.
    """
    base = output_path(spark, data_dir, "deliveries/enrichment")
    table, log = f"{base}/table", f"{base}/applied"
    weather = landed_weather(spark, data_dir)
    for b, source in new_deliveries(spark, table_path(data_dir, "shop_sales"), log):
        rows = source.select(*SALES_COLUMNS)
        landed = land_sales(rows)
        _write_quarantine(landed.quarantine, f"{base}/quarantine", b)
        _write_quarantine(join_weather(landed.valid, weather), table, b)
        commit_batch(spark, log, b)
    return spark.read.parquet(table).select(*ENRICHED_COLUMNS)
