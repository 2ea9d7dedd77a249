"""Hourly aggregates of the enriched transaction table.

All groupings first drop NULL keys, count with ``count(col)`` (which skips
NULLs) and average weather with ``avg`` (which skips NULLs), and rely on
Spark's partial aggregation: each task combines its own rows before the
shuffle, so a hot shop, product or hour never sends its lines through one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import CALENDAR, CORE_CATEGORIES, WEATHER, target_name
from demandcast.functions.calendar import calendar_parts, cyclic_hour, daypart_flags


def _weather_means(prefix: str = "") -> list:
    return [F.avg(F.col(w)).alias(prefix + w) for w in WEATHER]


def hourly_orders_by_store(enriched: DataFrame) -> DataFrame:
    """Orders per shop and hour with the group's mean weather."""
    return (
        enriched.filter(F.col("hour_ts").isNotNull() & F.col("store_id").isNotNull())
        .groupBy("store_id", "hour_ts")
        .agg(F.count("transaction_id").alias("orders"), *_weather_means())
    )


def hourly_category_counts(enriched: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Demand per hour and category (byte-for-byte spelling), mean weather, calendar parts.

    ``demand`` counts rows with a product id.  ``by`` adds leading keys, such
    as a split label, so several parts are counted in one aggregation.
    """
    counts = (
        enriched.filter(F.col("hour_ts").isNotNull() & F.col("product_category").isNotNull())
        .groupBy(*by, "hour_ts", "product_category")
        .agg(F.count("product_id").alias("demand"), *_weather_means())
    )
    return counts.withColumns(calendar_parts(F.col("hour_ts")))


def hourly_weather_features(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per-hour feature row: unweighted mean of the category groups' weather means.

    A category with one line weighs as much as one with a hundred, as the
    two-level grouping of the demand model has it.
    """
    return (
        counts.groupBy(*by, "hour_ts")
        .agg(*[F.avg(F.col(w)).alias(w) for w in WEATHER])
        .withColumns(calendar_parts(F.col("hour_ts")))
    )


def category_list(counts: DataFrame) -> list[str]:
    """Distinct non-null category spellings, sorted in binary order.

    One entry per spelling, so the list stays small whatever the data volume.
    """
    rows = (
        counts.filter(F.col("product_category").isNotNull())
        .select("product_category")
        .distinct()
        .collect()
    )
    return sorted((r[0] for r in rows), key=lambda s: s.encode("utf-8"))


def demand_table(
    counts: DataFrame, categories: list[str] | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Long, zero-filled hour x category demand next to the hour's features.

    Every hour of ``hourly_weather_features`` gets one row per category in
    ``categories`` (default: every spelling seen in ``counts``), generated by
    exploding the short category list on each hour; the rows then left-join
    the observed counts on both keys.  This is the long form of the wide
    pivot the model reads, without category names becoming column names.
    """
    if categories is None:
        categories = category_list(counts)
    features = hourly_weather_features(counts, by)
    grid = features.withColumn(
        "product_category", F.explode(F.array(*[F.lit(c) for c in categories]).cast("array<string>"))
    )
    observed = counts.select(*by, "hour_ts", "product_category", "demand")
    return grid.join(observed, [*by, "hour_ts", "product_category"], "left").select(
        *by,
        "hour_ts",
        "product_category",
        F.coalesce(F.col("demand"), F.lit(0).cast("bigint")).alias("demand"),
        *WEATHER,
        *CALENDAR,
    )


def hourly_category_variety(enriched: DataFrame) -> DataFrame:
    """Distinct product names per date, hour of day and category, with mean weather.

    Names and categories compare byte for byte, so two Unicode forms of a
    name count twice.  Spark plans the distinct count as a partial
    aggregation on (keys, product), so a hot product is combined map-side.
    """
    return (
        enriched.filter(F.col("hour_ts").isNotNull() & F.col("product_category").isNotNull())
        .groupBy(
            F.to_date("hour_ts").alias("sale_date"),
            F.hour("hour_ts").alias("hour_of_day"),
            "product_category",
        )
        .agg(F.count_distinct("product_detail").alias("variety"), *_weather_means())
    )


def variety_columns(categories=CORE_CATEGORIES) -> list[str]:
    return [f"variety_{target_name(c)}" for c in categories]


def variety_table(variety: DataFrame, categories=CORE_CATEGORIES) -> DataFrame:
    """One row per date and hour: core-category variety, weather and time features.

    Groups with any NULL weather mean are dropped first; other categories
    get no column but still make their hour a row.  The pivot is written as
    conditional sums over the fixed category list, so it needs no extra pass
    to discover values and names never clash.
    """
    complete = variety.dropna(subset=list(WEATHER))
    per_category = [
        F.sum(F.when(F.col("product_category") == c, F.col("variety")).otherwise(0))
        .cast("bigint")
        .alias(name)
        for c, name in zip(categories, variety_columns(categories))
    ]
    wide = complete.groupBy("sale_date", "hour_of_day").agg(
        *[F.avg(F.col(w)).alias(w) for w in WEATHER], *per_category
    )
    total = sum((F.col(n) for n in variety_columns(categories)), F.lit(0).cast("bigint"))
    hour = F.col("hour_of_day")
    return wide.select(
        "sale_date",
        "hour_of_day",
        *WEATHER,
        *variety_columns(categories),
        total.alias("total_unique_products"),
        *[c.alias(n) for n, c in cyclic_hour(hour).items()],
        *[c.alias(n) for n, c in daypart_flags(hour).items()],
    )


def variety_pivot_weather_key(variety: DataFrame, categories=CORE_CATEGORIES) -> DataFrame:
    """Variety pivot keyed on date, hour and the five weather means.

    The original grouping uses the floating weather means as pivot keys, so
    categories whose means differ in the last bit land on separate rows.
    Kept for comparison with ``variety_table``, which keys on date and hour.
    """
    keys = ["sale_date", "hour_of_day", *WEATHER]
    complete = variety.dropna(subset=list(WEATHER))
    per_category = [
        F.max(F.when(F.col("product_category") == c, F.col("variety")))
        .alias(name)
        for c, name in zip(categories, variety_columns(categories))
    ]
    wide = complete.groupBy(*keys).agg(*per_category).fillna(0, subset=variety_columns(categories))
    total = sum((F.col(n) for n in variety_columns(categories)), F.lit(0).cast("bigint"))
    return wide.withColumn("total_unique_products", total)


def approx_hourly_variety(enriched: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Estimated distinct products per date, hour of day and category, exact mean weather.

    ``approx_count_distinct`` keeps a fixed-size HyperLogLog++ sketch per
    group instead of the set of names, so neither the partial nor the final
    aggregation grows with the number of distinct products.  The estimate
    is capped by the group's non-null name count, which a distinct count
    can never exceed.
    """
    estimate = F.approx_count_distinct("product_detail", rsd)
    return (
        enriched.filter(F.col("hour_ts").isNotNull() & F.col("product_category").isNotNull())
        .groupBy(
            F.to_date("hour_ts").alias("sale_date"),
            F.hour("hour_ts").alias("hour_of_day"),
            "product_category",
        )
        .agg(
            F.least(estimate, F.count("product_detail")).cast("bigint").alias("approx_variety"),
            *_weather_means(),
        )
    )
