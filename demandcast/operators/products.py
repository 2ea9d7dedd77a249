"""One description per product, and how a product's sales move with the weather."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import WEATHER
from demandcast.functions.calendar import is_weekend

PRODUCT_TEXTS = ("product_category", "product_type", "product_detail")
SEASON = ("month", "hour_of_day", "weekend")


class ProductNames(NamedTuple):
    """``products``: one row per product id; ``ids``: the product id of each name."""

    products: DataFrame
    ids: DataFrame


def _most_frequent(value: str, chosen: Column | None = None) -> Column:
    """The non-null ``value`` with the largest sum of ``lines``, the least one on ties."""
    known = F.col(value).isNotNull() if chosen is None else F.col(value).isNotNull() & chosen
    return F.min_by(value, F.when(known, F.struct(-F.col("lines"), F.col(value))))


def product_names(lines: DataFrame) -> ProductNames:
    """The text that most lines of a product have, and the product that most lines of a name have.

    Texts compare byte for byte.  Lines are first counted per spelling, so even a
    product with a large share of all lines sends few rows on.
    """
    spellings = lines.where("product_id IS NOT NULL").groupBy("product_id", *PRODUCT_TEXTS).agg(F.count("*").alias("lines"))
    texts = F.array(*[F.struct(F.lit(t).alias("field"), F.col(t).alias("text")) for t in PRODUCT_TEXTS])
    products = (
        spellings.select("product_id", "lines", F.inline(texts))
        .groupBy("product_id", "field", "text").agg(F.sum("lines").alias("lines"))
        .groupBy("product_id").agg(*[_most_frequent("text", F.col("field") == t).alias(t) for t in PRODUCT_TEXTS])
    )
    ids = (
        spellings.where("product_detail IS NOT NULL")
        .groupBy("product_detail", "product_id").agg(F.sum("lines").alias("lines"))
        .groupBy("product_detail").agg(_most_frequent("product_id").alias("product_id"))
    )
    return ProductNames(products, ids)


def with_product_names(lines: DataFrame, names: ProductNames) -> DataFrame:
    """``lines`` with missing product ids found by name, and the texts of their product.

    A line whose product stays unknown keeps its own texts.
    """
    ids = names.ids.select(F.col("product_detail").alias("_name"), F.col("product_id").alias("_named"))
    products = names.products.select(F.col("product_id").alias("_id"), *[F.col(t).alias(f"_{t}") for t in PRODUCT_TEXTS])
    nameless = F.when(F.col("product_id").isNull(), F.col("product_detail"))
    found = lines.join(ids, nameless == F.col("_name"), "left").withColumn("product_id", F.coalesce("product_id", "_named"))
    repaired = {t: F.when(F.col("_id").isNull(), F.col(t)).otherwise(F.col(f"_{t}")) for t in PRODUCT_TEXTS}
    return found.join(products, F.col("product_id") == F.col("_id"), "left").withColumns(repaired).select(*lines.columns)


def weather_departures(hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Per hour and weather value, ``lean``: how far it is from the mean of like hours.

    Like hours share month, hour of day, and weekend or not; ``like_hours`` counts
    those with a value.  ``lean`` is NULL where the hour has no value.
    """
    means = weather.groupBy("hour_ts").agg(*[F.avg(w).alias(w) for w in WEATHER])
    values = F.array(*[F.struct(F.lit(w).alias("weather"), F.col(w).alias("value")) for w in WEATHER])
    ts = F.col("hour_ts")
    like = Window.partitionBy("weather", *SEASON)
    # Equal values give exactly 0, which the rounding of a mean might miss.
    constant = F.min("value").over(like) == F.max("value").over(like)
    lean = F.when(constant, 0.0).otherwise(F.col("value") - F.avg("value").over(like))
    return (
        hours.join(means, "hour_ts", "left")
        .select(ts, F.month(ts).alias("month"), F.hour(ts).alias("hour_of_day"), is_weekend(ts).alias("weekend"), F.inline(values))
        .select(
            "hour_ts", "weather", *SEASON,
            F.count("value").over(like).alias("like_hours"),
            F.when(F.col("value").isNotNull(), lean).alias("lean"),
        )
    )


def weather_effects(sold: DataFrame, weather: DataFrame) -> DataFrame:
    """Lines a product gains per unit of each weather value, among hours of one season and time.

    ``sold`` has the ``lines`` per ``product_id`` and ``hour_ts``.  Hours without a
    sale count as 0 but need no rows: as the weather is centred, they add nothing to
    the products, and the spread of sales follows from sums and the number of hours.
    """
    leans = weather_departures(sold.select("hour_ts").distinct(), weather)
    totals = leans.groupBy("weather").agg(F.count("lean").alias("hours"), F.sum(F.col("lean") ** 2).alias("ww"))
    sold = sold.where("product_id IS NOT NULL")
    n, s = F.col("like_hours"), F.sum("lines")
    sums = (
        sold.join(leans.where("lean IS NOT NULL"), "hour_ts")
        .groupBy("product_id", "weather", *SEASON, "like_hours")
        .agg(F.sum(F.col("lines") * F.col("lean")).alias("sw"), ((n * F.sum(F.col("lines") * F.col("lines")) - s * s) / n).alias("ss"))
        .groupBy("product_id", "weather").agg(F.sum("sw").alias("sw"), F.sum("ss").alias("ss"))
    )
    every = sold.select("product_id").distinct().select("product_id", F.explode(F.array(*map(F.lit, WEATHER))).alias("weather"))
    sw, ss, ww = F.coalesce("sw", F.lit(0.0)), F.col("ss"), F.col("ww")
    return every.join(totals, "weather").join(sums, ["product_id", "weather"], "left").select(
        "product_id", "weather", "hours",
        F.when(ww > 0, F.round(sw / ww, 9) + 0.0).alias("effect"),
        F.when((ww > 0) & (ss > 0), F.round(sw / F.sqrt(ss * ww), 9) + 0.0).alias("correlation"),
    )
