"""Comparison helpers shared by the test modules."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pandas as pd


def _norm_value(v, digits):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or hasattr(v, "dtype") and not hasattr(v, "tolist"):
        v = float(v)
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    return v


def rows_of(pdf: pd.DataFrame, columns, digits=6):
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    return Counter(tuple(_norm_value(v, digits) for v in row) for row in pdf.itertuples(index=False))


def assert_same_rows(spark_df, duck_pdf, digits=6):
    """Order-insensitive equality of a Spark result and a DuckDB result, doubles rounded."""
    columns = spark_df.columns
    left = rows_of(spark_df.toPandas(), columns, digits)
    right = rows_of(duck_pdf, columns, digits)
    assert sum(left.values()) == sum(right.values()), (sum(left.values()), sum(right.values()))
    missing = right - left
    extra = left - right
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
