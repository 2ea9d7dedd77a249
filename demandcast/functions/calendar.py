"""Calendar and time-of-day features derived from timestamps and hours."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day, as inclusive hour ranges: (name, first hour, last hour).
DAYPARTS = (("morning", 7, 11), ("afternoon", 12, 17), ("evening", 18, 22))


def floor_hour(ts: Column) -> Column:
    """Truncate a timestamp_ntz to the start of its hour, without time-zone arithmetic.

    ``date_trunc`` would go through the session time zone and can move an
    hour that does not exist there; this adds whole hours to midnight.
    """
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def day_of_week(ts: Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def is_weekend(ts: Column) -> Column:
    """1 on Saturday and Sunday, else 0 (NULL for a NULL timestamp)."""
    return F.when(ts.isNull(), F.lit(None).cast("int")).otherwise(
        F.when(F.weekday(ts) >= 5, 1).otherwise(0)
    )


def calendar_parts(ts: Column) -> dict[str, Column]:
    """hour_of_day 0-23, day_of_week Monday 0, month 1-12 of a timestamp."""
    return {
        "hour_of_day": F.hour(ts),
        "day_of_week": F.weekday(ts),
        "month": F.month(ts),
    }


def daypart_flags(hour: Column) -> dict[str, Column]:
    """is_morning (7-11), is_afternoon (12-17), is_evening (18-22) as 0/1 ints."""
    return {
        f"is_{name}": F.when(hour.between(first, last), 1).otherwise(0)
        for name, first, last in DAYPARTS
    }


def daypart_label(hour: Column) -> Column:
    """'morning', 'afternoon', 'evening' or 'other'."""
    expr = F.lit("other")
    for name, first, last in reversed(DAYPARTS):
        expr = F.when(hour.between(first, last), F.lit(name)).otherwise(expr)
    return expr


def cyclic_hour(hour: Column, period: int = 24) -> dict[str, Column]:
    """hour_sin and hour_cos of 2*pi*hour/period."""
    angle = hour.cast("double") * F.lit(2.0 * math.pi / period)
    return {"hour_sin": F.sin(angle), "hour_cos": F.cos(angle)}
