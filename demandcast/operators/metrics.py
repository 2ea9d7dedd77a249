"""Hold-out error measures as aggregate Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest denominator of the percentage error: the float64 machine epsilon.
MAPE_EPSILON = 2.0**-52


def mae(y: Column, p: Column) -> Column:
    return F.avg(F.abs(y - p))


def rmse(y: Column, p: Column) -> Column:
    return F.sqrt(F.avg(F.pow(y - p, 2)))


def r2(y: Column, p: Column) -> Column:
    """1 - SSE/SST; for constant y, 1 when every prediction is exact, else 0; NULL below 2 rows."""
    sse = F.sum(F.pow(y - p, 2))
    sst = F.var_pop(y) * F.count(y)
    return (
        F.when(F.count(y) < 2, F.lit(None).cast("double"))
        .when(sst > 0, 1 - sse / sst)
        .when(sse == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def mape(y: Column, p: Column) -> Column:
    """Mean of |y - p| / max(|y|, eps), as a fraction."""
    return F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(MAPE_EPSILON)))
