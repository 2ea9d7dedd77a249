"""Popularity, correlation and calendar reports over the enriched and hourly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import CORE_CATEGORIES, CORRELATED_WEATHER
from demandcast.functions.calendar import daypart_label, is_weekend


def product_frequency(enriched: DataFrame) -> DataFrame:
    """Sold lines per (category, product), both non-null and byte for byte."""
    return (
        enriched.filter(
            F.col("product_category").isNotNull() & F.col("product_detail").isNotNull()
        )
        .groupBy("product_category", "product_detail")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def rank_within(df: DataFrame, by: list[str], score: str, tie: str, k: int | None) -> DataFrame:
    """1-based ``rank`` per group by ``score`` descending then ``tie`` ascending; top ``k``.

    A ``row_number`` filter is planned as a per-group limit before the
    window's shuffle, so each group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*by).orderBy(F.col(score).desc(), F.col(tie).asc())
    ranked = df.withColumn("rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    return ranked


def top_products(
    enriched: DataFrame, categories=CORE_CATEGORIES, k: int = 5, by: tuple[str, ...] = ()
) -> DataFrame:
    """The ``k`` most sold products per core category (and per ``by`` keys).

    Only exact core spellings count; ties go to the smaller name in binary order.
    """
    counted = (
        enriched.filter(
            F.col("product_category").isin(*categories) & F.col("product_detail").isNotNull()
        )
        .groupBy(*by, "product_category", "product_detail")
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    ranked = rank_within(counted, [*by, "product_category"], "sales", "product_detail", k)
    return ranked.select(*by, "product_category", "rank", "product_detail", "sales")


def _pair_corr(a: str, b: str):
    """Pearson correlation of a and b over rows where both are present.

    Built from the centred co-moments, which Spark merges stably across
    partitions; NULL for fewer than two rows or a constant side.
    """
    sxy = F.regr_sxy(F.col(a), F.col(b))
    sxx = F.regr_sxx(F.col(a), F.col(b))
    syy = F.regr_syy(F.col(a), F.col(b))
    r = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r)


def _self_corr(a: str):
    return F.when(F.var_pop(F.col(a)) > 0, F.lit(1.0)).otherwise(F.lit(None).cast("double"))


def category_weather_corr(enriched: DataFrame, variables=CORRELATED_WEATHER) -> DataFrame:
    """Per category, the Pearson matrix of ``variables`` over its transaction rows.

    One aggregation computes every pair for every category; the matrix is
    then laid out one row per (category, variable).
    """
    variables = list(variables)
    aggs = []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            if i == j:
                aggs.append(_self_corr(a).alias(f"c_{i}_{j}"))
            elif i < j:
                aggs.append(_pair_corr(a, b).alias(f"c_{i}_{j}"))
    matrix = (
        enriched.filter(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(*aggs)
    )

    def cell(i, j):
        return F.col(f"c_{min(i, j)}_{max(i, j)}")

    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("variable"),
                *[cell(i, j).alias(b) for j, b in enumerate(variables)],
            )
            for i, a in enumerate(variables)
        ]
    )
    return matrix.select("product_category", F.inline(rows))


def monthly_category_demand(counts: DataFrame) -> DataFrame:
    """Demand and active hours per calendar month and category."""
    return (
        counts.groupBy(
            F.year("hour_ts").alias("year"), F.month("hour_ts").alias("month"), "product_category"
        )
        .agg(F.sum("demand").cast("bigint").alias("demand"), F.count(F.lit(1)).alias("active_hours"))
        .withColumn("mean_demand", F.col("demand") / F.col("active_hours"))
    )


def weather_band_demand(table: DataFrame, width: float = 5.0) -> DataFrame:
    """Mean hourly demand per category within temperature bands of ``width`` degrees."""
    band = (F.floor(F.col("temperature_C") / width) * width).cast("double")
    return (
        table.filter(F.col("temperature_C").isNotNull())
        .groupBy(band.alias("band"), "product_category")
        .agg(
            F.count_distinct("hour_ts").alias("hours"),
            F.avg(F.col("demand").cast("double")).alias("mean_demand"),
        )
    )


def rainy_hour_demand_lift(table: DataFrame) -> DataFrame:
    """Mean demand per category in rainy against dry hours, and their ratio."""
    rainy = F.col("rain_mm") > 0
    dry = F.col("rain_mm") == 0
    demand = F.col("demand").cast("double")
    out = table.groupBy("product_category").agg(
        F.count_if(rainy).alias("rainy_hours"),
        F.count_if(dry).alias("dry_hours"),
        F.avg(F.when(rainy, demand)).alias("rainy_mean"),
        F.avg(F.when(dry, demand)).alias("dry_mean"),
    )
    return out.withColumn(
        "lift",
        F.when(
            (F.col("dry_mean") != 0) & F.col("rainy_mean").isNotNull(),
            F.col("rainy_mean") / F.col("dry_mean"),
        ),
    )


def weekend_weekday_orders(hourly: DataFrame) -> DataFrame:
    """Mean orders per hour of day, weekend hours against weekday hours."""
    return (
        hourly.groupBy(
            is_weekend(F.col("hour_ts")).alias("is_weekend"), F.hour("hour_ts").alias("hour_of_day")
        )
        .agg(F.count(F.lit(1)).alias("hours"), F.sum("orders").cast("bigint").alias("orders"))
        .withColumn("mean_orders", F.col("orders") / F.col("hours"))
    )


def daypart_category_mix(counts: DataFrame) -> DataFrame:
    """Each category's share of the demand of each part of the day.

    The grouped table has one row per (daypart, category), so the window
    that totals a daypart runs over a handful of rows.
    """
    grouped = (
        counts.groupBy(daypart_label(F.col("hour_of_day")).alias("daypart"), "product_category")
        .agg(F.sum("demand").cast("bigint").alias("demand"))
        .filter(F.col("demand") > 0)
    )
    total = F.sum("demand").over(Window.partitionBy("daypart"))
    return grouped.withColumn("share", F.col("demand") / total)


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` with a 0-based ``position``.

    ``orderBy().limit()`` runs as a distributed top-k; only ``n`` rows are
    ranked afterwards.
    """
    head = df.orderBy(F.col(order_by).asc()).limit(n)
    position = F.row_number().over(Window.orderBy(F.col(order_by).asc())) - 1
    return head.select(position.cast("int").alias("position"), *df.columns)


def approx_top_products(
    enriched: DataFrame,
    categories=CORE_CATEGORIES,
    k: int = 5,
    candidates: int = 50,
    max_items_tracked: int = 10000,
) -> DataFrame:
    """Estimated ``k`` most sold products per core category from a frequent-items sketch.

    ``approx_top_k`` keeps a bounded frequent-items sketch per category
    (``max_items_tracked`` counters), merged across tasks like any partial
    aggregate, so no task ever holds one counter per product.  Each count
    is off by at most about 3.5 / ``max_items_tracked`` of the category's
    lines, and is exact while a category has fewer distinct products than
    the sketch tracks.  The sketch reports ``candidates`` items, which are
    re-ranked by estimate then name so ties break as in ``top_products``.
    """
    counted = enriched.filter(
        F.col("product_category").isin(*categories) & F.col("product_detail").isNotNull()
    )
    sketched = counted.groupBy("product_category").agg(
        F.expr(
            f"approx_top_k(product_detail, {int(candidates)}, {int(max_items_tracked)})"
        ).alias("items")
    )
    ranked = sketched.select(
        "product_category",
        F.posexplode(
            F.slice(
                F.sort_array(
                    F.transform(
                        "items",
                        lambda it: F.struct(
                            (-it["count"]).alias("neg"), it["item"].alias("product_detail")
                        ),
                    )
                ),
                1,
                k,
            )
        ).alias("pos", "entry"),
    )
    return ranked.select(
        "product_category",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("entry.product_detail").alias("product_detail"),
        (-F.col("entry.neg")).cast("bigint").alias("est_sales"),
    )
