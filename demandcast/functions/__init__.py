"""Column-level helpers.  Every function returns a native Spark ``Column``."""

from demandcast.functions.calendar import (
    calendar_parts,
    cyclic_hour,
    daypart_flags,
    daypart_label,
    day_of_week,
    floor_hour,
    is_weekend,
)
from demandcast.functions.numbers import (
    clip_nonnegative,
    locale_double,
    nan_to_null,
    round_tenth,
    text_number_is_valid,
)
from demandcast.functions.parsing import (
    sale_hour,
    sale_timestamp,
    valid_time_of_day,
    weather_hour,
)

__all__ = [
    "calendar_parts",
    "clip_nonnegative",
    "cyclic_hour",
    "day_of_week",
    "daypart_flags",
    "daypart_label",
    "floor_hour",
    "is_weekend",
    "locale_double",
    "nan_to_null",
    "round_tenth",
    "sale_hour",
    "sale_timestamp",
    "text_number_is_valid",
    "valid_time_of_day",
    "weather_hour",
]
