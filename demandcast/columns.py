"""Column names, schemas and fixed vocabularies shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Weather measures after renaming, in the order every model and report uses.
WEATHER = ("temperature_C", "rain_mm", "snow_cm", "cloud_cover_pct", "wind_speed_kmh")

# Weather measures the orders forest uses: snow is not one of them.
FOREST_WEATHER = ("temperature_C", "rain_mm", "cloud_cover_pct", "wind_speed_kmh")

# Weather measures of the per-category correlation report.
CORRELATED_WEATHER = ("temperature_C", "rain_mm", "cloud_cover_pct")

# Export header -> our name.  The export's own headers, in export order.
WEATHER_RENAMES = {
    "temperature_2m": "temperature_C",
    "rain": "rain_mm",
    "snowfall": "snow_cm",
    "cloud_cover": "cloud_cover_pct",
    "wind_speed_10m": "wind_speed_kmh",
}

# Text-typed numeric columns of the weather export.
WEATHER_TEXT_NUMBERS = ("temperature_2m", "rain", "snowfall", "wind_speed_10m")

# The four core categories, exactly as the tills print them, in report order.
CORE_CATEGORIES = ("Coffee", "Tea", "Drinking Chocolate", "Bakery")

SALES_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "transaction_time",
    "transaction_qty",
    "store_id",
    "store_location",
    "product_id",
    "unit_price",
    "product_category",
    "product_type",
    "product_detail",
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("transaction_time", T.StringType()),
        T.StructField("transaction_qty", T.IntegerType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("store_location", T.StringType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("product_detail", T.StringType()),
    ]
)

WEATHER_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("temperature_2m", T.StringType()),
        T.StructField("rain", T.StringType()),
        T.StructField("snowfall", T.StringType()),
        T.StructField("cloud_cover", T.DoubleType()),
        T.StructField("wind_speed_10m", T.StringType()),
    ]
)

RECEIPT_SCHEMA = T.StructType(
    [T.StructField("transaction_id", T.LongType()), T.StructField("receipt_id", T.LongType())]
)

# Every reading the weather service exported, with the time of its export.
READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        *WEATHER_EXPORT_SCHEMA.fields,
    ]
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("temperature_C", T.DoubleType()),
        T.StructField("rain_mm", T.DoubleType()),
        T.StructField("snow_cm", T.DoubleType()),
        T.StructField("cloud_cover_pct", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("sold_at", T.TimestampNTZType()),
        T.StructField("hour_of_day", T.IntegerType()),
    ]
)

LANDED_SALES_COLUMNS = SALES_COLUMNS + ("sold_at", "hour_ts")
ENRICHED_COLUMNS = LANDED_SALES_COLUMNS + WEATHER
CALENDAR = ("hour_of_day", "day_of_week", "month")


def target_name(category: str) -> str:
    """Snake-case column suffix of a category: 'Drinking Chocolate' -> 'drinking_chocolate'."""
    return "_".join(category.strip().lower().split())
