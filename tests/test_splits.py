import math

import pytest
from pyspark.sql import functions as F

from demandcast.operators import splits
from demandcast.operators.series import chronological_split, lag_and_rolling_mean
from demandcast.operators.splits import seeded_split


def test_lag_and_rolling_over_gaps(spark):
    # Orders 1..26 on hours with gaps in time: rows, not hours, are counted.
    rows = [(i, f"2023-0{1 + (i % 3)}-{1 + i:02d} {i % 24:02d}:00:00") for i in range(1, 27)]
    df = spark.createDataFrame(rows, "orders long, ts string").select(
        "orders", F.col("ts").cast("timestamp_ntz").alias("hour_ts")
    )
    ordered = sorted(rows, key=lambda r: r[1])
    out = lag_and_rolling_mean(df, "hour_ts", "orders", "lag", "mean", n=24).filter(
        F.col("mean").isNotNull()
    )
    got = sorted((r.hour_ts.isoformat(sep=" "), r.lag, r.mean) for r in out.collect())
    values = [r[0] for r in ordered]
    want = [
        (ordered[i][1], values[i - 1], sum(values[i - 23 : i + 1]) / 24)
        for i in range(23, len(values))
    ]
    assert got == sorted(want)


def test_rolling_exclusive_window(spark):
    df = spark.range(30).select(
        (F.col("id") + 1).alias("orders"),
        F.timestamp_add("HOUR", F.col("id"), F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")).alias(
            "hour_ts"
        ),
    )
    out = lag_and_rolling_mean(df, "hour_ts", "orders", "lag", "mean", 24, False).filter(
        F.col("mean").isNotNull()
    )
    got = sorted((r.orders, r.mean) for r in out.collect())
    assert got == [(k, sum(range(k - 24, k)) / 24) for k in range(25, 31)]


@pytest.mark.parametrize("n", [1, 5, 11, 15, 1000])
def test_chronological_split_sizes(spark, n):
    df = spark.range(n).select(
        F.timestamp_add("HOUR", F.col("id") * 7, F.lit("2023-01-01 00:00:00").cast("timestamp_ntz")).alias(
            "hour_ts"
        )
    )
    out = chronological_split(df, "hour_ts").collect()
    test = sorted(r.hour_ts for r in out if r.split == "test")
    k = math.ceil(n / 5)
    assert len(test) == k
    assert test == sorted(r.hour_ts for r in out)[n - k :]


@pytest.mark.parametrize("n", [11, 997, 5000])
def test_seeded_split_exact_and_stable(spark, n):
    df = spark.range(n).withColumnRenamed("id", "key")
    a = seeded_split(df, ["key"]).filter("split = 'test'").select("key")
    b = seeded_split(df.repartition(7), ["key"]).filter("split = 'test'").select("key")
    got_a = sorted(r.key for r in a.collect())
    assert len(got_a) == math.ceil(n / 5)
    assert got_a == sorted(r.key for r in b.collect())
    # Not the smallest or largest keys: a hash order, not key order.
    assert got_a != list(range(len(got_a)))


def test_seeded_split_with_copies(spark):
    # One key carries most rows; the test count stays exact.
    df = spark.range(1000).select(F.when(F.col("id") < 700, 0).otherwise(F.col("id")).alias("key"))
    out = seeded_split(df, ["key"])
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts["test"] == 200 and counts["train"] == 800
    assert out.count() == 1000


def test_exact_size_with_null_keys_in_cut_bucket(spark):
    """Copies whose key holds NULLs still count toward the exact test size."""
    from demandcast.operators.splits import seeded_split

    rows = [(i % 3, None if i % 2 else "x", None) for i in range(37)]
    df = spark.createDataFrame(rows, "a int, b string, c double").repartition(5)
    out = seeded_split(df, ["a", "b", "c"], 42, 0.2)
    assert out.count() == 37
    assert out.filter("split = 'test'").count() == 8
    again = seeded_split(df.repartition(2), ["a", "b", "c"], 42, 0.2)
    per_key = lambda d: sorted(
        tuple(r) for r in d.filter("split = 'test'").groupBy("a", "b", "c").count().collect()
    )
    assert per_key(out) == per_key(again)


@pytest.mark.parametrize("few_rows", [1 << 16, 20])
@pytest.mark.parametrize("copies", [1, 3, 2000])
def test_a_split_reads_its_input_twice(spark, monkeypatch, copies, few_rows):
    """However many rows share the hash at the cut, and however many rounds the selection takes."""
    monkeypatch.setattr(splits, "FEW_ROWS", few_rows)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    n = 2000
    df = spark.range(n).select(F.floor(F.col("id") / copies).alias("key")).mapInPandas(counted, "key long")
    out = seeded_split(df, ["key"])
    assert read.value == 2 * n
    assert out.where("split = 'test'").count() == n // 5


def test_split_of_no_rows(spark):
    out = seeded_split(spark.range(0), ["id"])
    assert out.columns == ["id", "split"] and out.isEmpty()
