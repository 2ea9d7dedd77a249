"""Row-ordered series operations that stay distributed.

A window with ``orderBy`` but no ``partitionBy`` moves a whole table into
one task.  Here rows are first numbered in parallel: each series is cut
into calendar-month buckets, a small table of bucket sizes gives every
bucket its starting offset, and rows are numbered inside their bucket.
Windows that look back a fixed number of rows then run per bucket, with
the last rows of the preceding buckets copied in as a halo.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW = "_row"
BUCKET = "_bucket"
OFFSET = "_offset"


def month_bucket(ts: Column) -> Column:
    """Default bucket of a time-ordered row: its calendar month, as yyyymm."""
    return F.year(ts) * 100 + F.month(ts)


def bucket_offsets(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows per (series, bucket) and the number of rows in earlier buckets.

    The table has one row per series and month, so its window is small.
    """
    sizes = df.groupBy(*by, BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*by).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn(OFFSET, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))


def number_rows(
    df: DataFrame, order_col: str, by: list[str] | tuple = (), bucket: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add a 0-based ``_row`` per series in ``order_col`` order, computed per bucket.

    Returns the numbered rows and the bucket table (``_bucket``, ``_rows``,
    ``_offset`` per series).  ``order_col`` must be unique within a series.
    """
    by = list(by)
    keyed = df.withColumn(BUCKET, bucket if bucket is not None else month_bucket(F.col(order_col)))
    offsets = bucket_offsets(keyed, by)
    inside = Window.partitionBy(*by, BUCKET).orderBy(order_col)
    numbered = keyed.join(offsets.select(*by, BUCKET, OFFSET), [*by, BUCKET]).withColumn(
        ROW, F.col(OFFSET) + F.row_number().over(inside) - 1
    )
    return numbered.drop(OFFSET), offsets


def lag_and_rolling_mean(
    df: DataFrame,
    order_col: str,
    value_col: str,
    lag_name: str,
    mean_name: str,
    n: int = 24,
    include_current: bool = True,
    by: list[str] | tuple = (),
) -> DataFrame:
    """Previous-row value and the mean of ``n`` rows, per series, in row order.

    ``lag_name`` is the value of the previous row, however far back in time.
    ``mean_name`` averages the ``n`` rows ending with the current one (or,
    with ``include_current=False``, the ``n`` rows before it) and is NULL
    until ``n`` such rows exist.  Gaps in time are not filled.
    """
    by = list(by)
    numbered, offsets = number_rows(df, order_col, by)
    halo_size = n if not include_current else max(n - 1, 1)
    targets = offsets.select(*by, F.col(BUCKET).alias("_target"), F.col(OFFSET).alias("_start"))
    near_start = (F.col(ROW) >= F.col("_start") - halo_size) & (F.col(ROW) < F.col("_start"))
    if by:
        halo = numbered.join(targets, [*by]).filter(near_start)
    else:
        halo = numbered.join(F.broadcast(targets), near_start)
    halo = halo.withColumn(BUCKET, F.col("_target")).drop("_target", "_start")
    rows = numbered.withColumn("_halo", F.lit(False)).unionByName(
        halo.withColumn("_halo", F.lit(True))
    )
    ordered = Window.partitionBy(*by, BUCKET).orderBy(ROW)
    frame = ordered.rowsBetween(-(n - 1), 0) if include_current else ordered.rowsBetween(-n, -1)
    out = rows.withColumns(
        {
            lag_name: F.lag(F.col(value_col), 1).over(ordered),
            mean_name: F.when(
                F.count(F.col(value_col)).over(frame) == n,
                F.avg(F.col(value_col).cast("double")).over(frame),
            ),
        }
    )
    return out.filter(~F.col("_halo")).drop("_halo", BUCKET)


def test_count(n: Column, test_fraction: float) -> Column:
    """ceil(test_fraction * n), computed on integers so 0.2 * 15 is exactly 3."""
    frac = Fraction(str(test_fraction)).limit_denominator(1_000_000)
    return F.floor((n * frac.numerator + (frac.denominator - 1)) / frac.denominator).cast("bigint")


def test_count_of(n: int, test_fraction: float) -> int:
    """Python twin of ``test_count``."""
    frac = Fraction(str(test_fraction)).limit_denominator(1_000_000)
    return -((-n * frac.numerator) // frac.denominator)


def chronological_split(
    df: DataFrame, order_col: str, test_fraction: float = 0.2, by: list[str] | tuple = ()
) -> DataFrame:
    """Mark the latest ``ceil(test_fraction * n)`` rows of each series as 'test'.

    Adds ``split`` ('train' or 'test'); ``order_col`` must be unique per series.
    Without series keys the total is one number taken from the bucket table.
    """
    by = list(by)
    numbered, offsets = number_rows(df, order_col, by)
    if by:
        totals = offsets.groupBy(*by).agg(F.sum("_rows").alias("_n"))
        numbered = numbered.join(totals, by)
        n = F.col("_n")
    else:
        total = offsets.agg(F.sum("_rows")).first()[0] or 0
        n = F.lit(total).cast("bigint")
    cut = n - test_count(n, test_fraction)
    split = F.when(F.col(ROW) >= cut, F.lit("test")).otherwise(F.lit("train"))
    return numbered.withColumn("split", split).drop(ROW, BUCKET, "_n")
