"""Parsing of the tills' date and time text and of the weather export's hour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day as the tills mean to write it: H:MM:SS or HH:MM:SS, with
# hours 0-23 and minutes and seconds 0-59, checked by the pattern alone.
_TIME_OF_DAY = r"^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
# The weather export's hour: yyyy-MM-ddTHH:mm.
_EXPORT_HOUR = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def valid_time_of_day(time_text: Column) -> Column:
    """True when the text, without surrounding spaces, is a real time of day.

    Hours run 0-23, minutes and seconds 0-59; ``24:00:00``, ``12:61:30``,
    ``08:15`` and ``10.45.00`` are not times.  NULL text gives False.
    """
    return F.coalesce(F.trim(time_text).rlike(_TIME_OF_DAY), F.lit(False))


def _time_parts(time_text: Column) -> tuple[Column, Column, Column]:
    """Hour, minute and second of a valid time; other text gives any number or NULL."""
    padded = F.lpad(F.trim(time_text), 8, "0")
    return tuple(F.substring(padded, at, 2).try_cast("int") for at in (1, 4, 7))


def valid_sale_times(date_col: Column, time_text: Column) -> tuple[Column, Column]:
    """Moment and start of the hour of lines known to have a date and a valid time."""
    h, m, s = _time_parts(time_text)
    midnight = date_col.cast("timestamp_ntz")
    return F.timestamp_add("SECOND", h * 3600 + m * 60 + s, midnight), F.timestamp_add("HOUR", h, midnight)


def sale_timestamp(date_col: Column, time_text: Column) -> Column:
    """Local sale moment (timestamp without zone) from a date and a time-of-day text.

    NULL unless the date is present and the time passes ``valid_time_of_day``.
    Built as midnight plus whole seconds, integer arithmetic without zones.
    """
    moment, _ = valid_sale_times(date_col, time_text)
    return F.when(date_col.isNotNull() & valid_time_of_day(time_text), moment)


def sale_hour(date_col: Column, time_text: Column) -> Column:
    """Start of the sale's hour, the same as flooring ``sale_timestamp``."""
    _, hour = valid_sale_times(date_col, time_text)
    return F.when(date_col.isNotNull() & valid_time_of_day(time_text), hour)


def weather_hour(time_text: Column) -> Column:
    """Hour start of the weather export (``yyyy-MM-ddTHH:mm``) as timestamp_ntz; NULL if malformed."""
    return F.when(
        F.coalesce(time_text.rlike(_EXPORT_HOUR), F.lit(False)),
        time_text.try_cast("timestamp_ntz"),
    )
