"""Defect counts of the raw inputs and of the weather join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import CORE_CATEGORIES, SALES_COLUMNS, WEATHER, WEATHER_TEXT_NUMBERS
from demandcast.operators.landing import parse_weather, sales_line_is_valid, weather_row_is_valid


def _defect_counts_to_rows(totals: DataFrame, names: list[str], value_name: str) -> DataFrame:
    """Turn a one-row table of named totals into one row per check."""
    return totals.unpivot([], names, "check", value_name).select(
        "check", F.coalesce(F.col(value_name), F.lit(0)).cast("bigint").alias(value_name)
    )


def _ordered(parts: list[DataFrame], names: list[str], value_name: str) -> DataFrame:
    """Union the per-part check rows; every name appears once."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    missing = [n for n in names]
    return out.select("check", value_name).filter(F.col("check").isin(*missing))


def _reading_key():
    """A five-value weather reading; as a struct, NULLs are equal and so are 0.0 and -0.0."""
    return F.struct(*[F.col(w) for w in WEATHER])


def sales_quality(sales: DataFrame, categories=CORE_CATEGORIES) -> DataFrame:
    """One row per defect check of the raw till lines; checks may overlap.

    All per-row checks are conditional counts of one aggregation.  Repeated
    lines are counted per transaction id, since rows sharing an id are
    identical; that grouping combines map-side before its shuffle.
    """
    cat = F.col("product_category")
    folded = F.lower(F.trim(cat))
    variant = cat.isNotNull() & ~cat.isin(*categories) & folded.isin(
        *[c.lower() for c in categories]
    )
    row_names = [
        "lines",
        "invalid_time",
        "null_date",
        "null_product_id",
        "null_category",
        "null_detail",
        "null_price",
        "category_variant",
        "non_core",
    ]
    per_row = sales.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~sales_line_is_valid(sales)).alias("invalid_time"),
        F.count_if(F.col("transaction_date").isNull()).alias("null_date"),
        F.count_if(F.col("product_id").isNull()).alias("null_product_id"),
        F.count_if(cat.isNull()).alias("null_category"),
        F.count_if(F.col("product_detail").isNull()).alias("null_detail"),
        F.count_if(F.col("unit_price").isNull()).alias("null_price"),
        F.count_if(variant).alias("category_variant"),
        F.count_if(cat.isNotNull() & ~cat.isin(*categories)).alias("non_core"),
    )
    repeats = (
        sales.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.sum(F.col("copies") - 1).alias("repeated_lines"))
    )
    names = row_names[:1] + ["repeated_lines"] + row_names[1:]
    parts = [
        _defect_counts_to_rows(per_row, row_names, "lines"),
        _defect_counts_to_rows(repeats, ["repeated_lines"], "lines"),
    ]
    return _ordered(parts, names, "lines")


def weather_quality(export: DataFrame) -> DataFrame:
    """One row per defect check of the weather export.

    Row-level checks come from one pass over the export; hour-level checks
    (repeats, revisions, gaps) from one grouping of the valid rows by hour.
    """
    ok = weather_row_is_valid()
    comma = F.lit(False)
    for name in WEATHER_TEXT_NUMBERS:
        comma = comma | F.coalesce(F.col(name).contains(","), F.lit(False))
    rows = export.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~ok).alias("invalid_rows"),
        F.count_if(comma).alias("comma_decimals"),
    )
    valid = parse_weather(export.filter(ok))
    null_names = [f"null_{w}" for w in WEATHER]
    nulls = valid.agg(*[F.count_if(F.col(w).isNull()).alias(f"null_{w}") for w in WEATHER])
    per_hour = valid.groupBy("hour_ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(_reading_key()).alias("readings"),
    )
    hours = per_hour.agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("n") >= 2).alias("repeated_hours"),
        F.count_if(F.col("readings") >= 2).alias("revised_hours"),
        F.min("hour_ts").alias("first_hour"),
        F.max("hour_ts").alias("last_hour"),
    ).select(
        "hours",
        "repeated_hours",
        "revised_hours",
        (
            F.timestamp_diff("HOUR", F.col("first_hour"), F.col("last_hour")) + 1 - F.col("hours")
        ).alias("missing_hours"),
    )
    hour_names = ["hours", "repeated_hours", "revised_hours", "missing_hours"]
    names = ["rows", "invalid_rows", *hour_names, *null_names, "comma_decimals"]
    parts = [
        _defect_counts_to_rows(rows, ["rows", "invalid_rows", "comma_decimals"], "n"),
        _defect_counts_to_rows(hours, hour_names, "n"),
        _defect_counts_to_rows(nulls, null_names, "n"),
    ]
    return _ordered(parts, names, "n")


def weather_join_misses(landed_sales: DataFrame, landed_weather: DataFrame) -> DataFrame:
    """Hours of valid lines that have no weather row, with their line counts.

    Sales are counted per hour first (partial aggregation), then anti-joined
    with the distinct weather hours, so the join sees one row per hour.
    """
    lines = landed_sales.groupBy("hour_ts").agg(F.count(F.lit(1)).alias("lines"))
    hours = landed_weather.select("hour_ts").distinct()
    return lines.join(hours, "hour_ts", "left_anti")


def repeated_weather_hours(landed_sales: DataFrame, landed_weather: DataFrame) -> DataFrame:
    """Weather hours exported more than once, and the join rows each repetition adds."""
    readings = landed_weather.groupBy("hour_ts").agg(
        F.count(F.lit(1)).alias("weather_rows"),
        F.count_distinct(_reading_key()).alias("distinct_readings"),
    ).filter(F.col("weather_rows") >= 2)
    lines = landed_sales.groupBy("hour_ts").agg(F.count(F.lit(1)).alias("sales_lines"))
    joined = readings.join(lines, "hour_ts", "left").withColumn(
        "sales_lines", F.coalesce(F.col("sales_lines"), F.lit(0).cast("bigint"))
    )
    return joined.select(
        "hour_ts",
        "weather_rows",
        "distinct_readings",
        "sales_lines",
        (F.col("sales_lines") * (F.col("weather_rows") - 1)).alias("extra_rows"),
    )


def category_spelling_clashes(sales: DataFrame) -> DataFrame:
    """Category values, without outer white space and in lower case, that have two or more raw spellings."""
    cat = F.col("product_category")
    per_spelling = (
        sales.filter(cat.isNotNull())
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("folded", F.lower(F.regexp_replace(cat, r"(?U)^\s+|\s+$", "")))
    )
    return (
        per_spelling.groupBy("folded")
        .agg(
            F.array_sort(F.collect_list("product_category")).alias("spellings"),
            F.sum("lines").cast("bigint").alias("lines"),
        )
        .filter(F.size("spellings") >= 2)
    )
