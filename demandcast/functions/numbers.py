"""Numeric parsing and post-processing of predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after spaces are removed and a comma became a point.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _normalised(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit(","), F.lit("."))


def _is_missing_text(norm: Column) -> Column:
    return norm.isNull() | (norm == "") | (F.lower(norm) == "nan")


def text_number_is_valid(text: Column) -> Column:
    """True when a text number is missing (NULL, empty, nan) or a decimal number.

    Spaces are removed and a decimal comma counts as a point first, so
    ``' 1 234,5'`` is valid and ``'1.234,5'`` is not.
    """
    norm = _normalised(text)
    return _is_missing_text(norm) | F.coalesce(norm.rlike(_DECIMAL), F.lit(False))


def locale_double(text: Column) -> Column:
    """Parse a text number written with a decimal point or comma; missing or junk gives NULL."""
    norm = _normalised(text)
    return F.when(
        ~_is_missing_text(norm) & norm.rlike(_DECIMAL), norm.try_cast("double")
    )


def nan_to_null(c: Column) -> Column:
    """Turn a floating NaN into NULL so that averages skip it."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def clip_nonnegative(c: Column) -> Column:
    """Negative values become 0.0; NULL stays NULL (unlike greatest(c, 0))."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def round_tenth(c: Column) -> Column:
    """Round to one decimal, half to even on the tenths, and never return -0.0."""
    return F.rint(c * 10.0) / 10.0 + F.lit(0.0)
