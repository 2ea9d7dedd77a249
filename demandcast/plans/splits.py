"""Train/test splits of the three modelling tables, saved for reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import ENRICHED_COLUMNS
from demandcast.operators.hourly import variety_columns
from demandcast.operators.series import chronological_split
from demandcast.operators.splits import seeded_split
from demandcast.plans.features import forest_input_features
from demandcast.plans.hourly import variety_table
from demandcast.plans.preparation import enriched_sales
from demandcast.session import output_path
from demandcast.sources.sinks import current_table, publish_table, write_and_read

SEED = 42
TEST_FRACTION = 0.2


def split_transactions(enriched: DataFrame, seed: int = SEED) -> DataFrame:
    """Enriched rows with ``split``; the key is the whole row, so copies are interchangeable."""
    return seeded_split(enriched, list(ENRICHED_COLUMNS), seed, TEST_FRACTION)


def split_hours(table: DataFrame, keys=("sale_date", "hour_of_day"), seed: int = SEED) -> DataFrame:
    """Hourly rows with ``split``, drawn by a seeded hash of the hour keys."""
    return seeded_split(table, list(keys), seed, TEST_FRACTION)


def written_variety_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The variety table in a file, since a split reads its input more than once."""
    return write_and_read(
        spark, variety_table(spark, data_dir), output_path(spark, data_dir, "variety/hourly_table")
    )


def transaction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded split of the enriched transaction rows: transaction_id and split."""
    return split_transactions(enriched_sales(spark, data_dir)).select("transaction_id", "split")


def hour_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded split of the variety table's hours."""
    return split_hours(written_variety_table(spark, data_dir)).select("sale_date", "hour_of_day", "split")


def demand_split_location(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, data_dir, "splits/demand")


def variety_split_location(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, data_dir, "splits/variety")


def build_transaction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the current enriched rows anew and save both parts as one version."""
    split = split_transactions(enriched_sales(spark, data_dir))
    return publish_table(spark, split, demand_split_location(spark, data_dir), ["split"], few_values=True)


def build_variety_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the hours of the current variety table anew and save both parts as one version."""
    split = split_hours(written_variety_table(spark, data_dir))
    return publish_table(spark, split, variety_split_location(spark, data_dir), ["split"], few_values=True)


def saved_transaction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows of the saved demand split, building and saving it when absent.

    A saved split is reused as it is when all its rows can be read, even if the
    input changed since.
    """
    saved = current_table(spark, demand_split_location(spark, data_dir), ["split", *ENRICHED_COLUMNS])
    return saved if saved is not None else build_transaction_split(spark, data_dir)


def saved_variety_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variety table rows of the saved hour split, rebuilt unless complete with targets."""
    saved = current_table(spark, variety_split_location(spark, data_dir), ["split", *variety_columns()])
    return saved if saved is not None else build_variety_split(spark, data_dir)


def rebuild_saved_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace both saved splits by new ones over the current input; rows of each part.

    The parts of a split change together: until the new version is complete, the
    reuse jobs return the old one.
    """
    sizes = None
    for name, build in (("demand", build_transaction_split), ("variety", build_variety_split)):
        split = build(spark, data_dir)
        counts = split.agg(*[F.count_if(F.col("split") == part).alias(part) for part in ("train", "test")])
        rows = counts.select(
            F.lit(name).alias("dataset"), F.expr("stack(2, 'train', train, 'test', test) AS (split, rows)")
        )
        sizes = rows if sizes is None else sizes.unionByName(rows)
    return sizes


def reuse_or_build_demand_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved transaction split in use: transaction_id and split."""
    return saved_transaction_split(spark, data_dir).select("transaction_id", "split")


def reuse_or_build_variety_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved variety split in use: one row per hour with its split."""
    return saved_variety_split(spark, data_dir).select("sale_date", "hour_of_day", "split")


def split_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three modelling tables and of their train and test parts."""
    orders = chronological_split(forest_input_features(spark, data_dir), "hour_ts")
    demand = split_transactions(enriched_sales(spark, data_dir))
    variety = split_hours(written_variety_table(spark, data_dir))
    parts = []
    for name, df in (("orders", orders), ("demand", demand), ("variety", variety)):
        counts = df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
        all_rows = counts.agg(F.lit("all").alias("split"), F.sum("rows").cast("bigint").alias("rows"))
        parts.append(counts.unionByName(all_rows).withColumn("dataset", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "split", "rows")
