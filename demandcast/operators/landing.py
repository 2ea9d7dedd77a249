"""Typing and validation of raw inputs, with quarantine of lines that do not parse."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.columns import (
    SALES_COLUMNS,
    WEATHER,
    WEATHER_EXPORT_SCHEMA,
    WEATHER_RENAMES,
    WEATHER_TEXT_NUMBERS,
)
from demandcast.operators.copies import one_row_per_id
from demandcast.functions.numbers import locale_double, nan_to_null, text_number_is_valid
from demandcast.functions.parsing import (
    valid_sale_times,
    valid_time_of_day,
    weather_hour,
)


class Landed(NamedTuple):
    """Rows that parsed, and the untouched rows that did not."""

    valid: DataFrame
    quarantine: DataFrame


def sales_line_is_valid(df: DataFrame):
    """Column: the line has a date and a real time of day."""
    return F.col("transaction_date").isNotNull() & valid_time_of_day(F.col("transaction_time"))


def land_sales(sales: DataFrame) -> Landed:
    """Split raw till lines into typed valid lines and a quarantine.

    Valid lines keep their eleven columns unchanged and gain ``sold_at``
    (date plus time of day, no zone) and ``hour_ts`` (``sold_at`` floored to
    the hour).  Repeated lines stay repeated; no text is folded.
    """
    ok = sales_line_is_valid(sales)
    sold_at, hour = valid_sale_times(F.col("transaction_date"), F.col("transaction_time"))
    valid = sales.filter(ok).withColumns({"sold_at": sold_at, "hour_ts": hour})
    quarantine = sales.filter(~ok).select(*SALES_COLUMNS)
    return Landed(valid, quarantine)


def weather_row_is_valid():
    """Column: the export hour reads yyyy-MM-ddTHH:mm and every text number parses."""
    ok = weather_hour(F.col("time")).isNotNull()
    for name in WEATHER_TEXT_NUMBERS:
        ok = ok & text_number_is_valid(F.col(name))
    return ok


def parsed_weather_columns() -> list:
    """``hour_ts`` and the five typed, renamed weather columns of an export row."""
    cols = [weather_hour(F.col("time")).alias("hour_ts")]
    for raw, ours in WEATHER_RENAMES.items():
        if raw in WEATHER_TEXT_NUMBERS:
            cols.append(locale_double(F.col(raw)).alias(ours))
        else:
            cols.append(nan_to_null(F.col(raw)).alias(ours))
    return cols


def parse_weather(export: DataFrame) -> DataFrame:
    """Typed, renamed weather columns of export rows (no validity filter)."""
    return export.select(*parsed_weather_columns())


def land_weather(export: DataFrame) -> Landed:
    """Split the weather export into typed hours and a quarantine.

    Text numbers lose their spaces, read a decimal comma as a point, and
    ``nan``/empty/NULL become NULL; any other text quarantines the row.
    Repeated hours are kept, one row per export row.
    """
    ok = weather_row_is_valid()
    valid = parse_weather(export.filter(ok)).select("hour_ts", *WEATHER)
    quarantine = export.filter(~ok).select(*[f.name for f in WEATHER_EXPORT_SCHEMA.fields])
    return Landed(valid, quarantine)


def dedupe_sales(sales: DataFrame, work_path: str) -> DataFrame:
    """One row per distinct raw line, all eleven columns compared byte for byte.

    Lines sharing a transaction_id are identical, so ids alone are compared.
    One copy of every id survives, whatever the partitioning.
    """
    return one_row_per_id(sales, work_path).select(*SALES_COLUMNS)
