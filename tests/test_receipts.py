"""Receipts, baskets, weather versions and the monthly backtest against plain Python."""

import os
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from demandcast.columns import WEATHER
from demandcast.operators import baskets as B
from demandcast.operators.forest import ForestSettings
from demandcast.operators.landing import land_weather
from demandcast.operators.readings import newest_readings, reading_versions
from demandcast.plans import orders, preparation, receipts
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_versions_of_readings(spark):
    # Readings made up for this test: id, export night, temperature and rain as exported.
    readings = [
        (1, 1, "5,0", "0"), (2, 2, "5.0", "-0.0"), (3, 3, "6", "0"), (4, 3, "5", "0"), (5, 4, "7", "nan"), (6, 5, "7", None),
        (7, 6, "5", "0"), (8, 7, "unreadable", "0"), (9, None, "9", "1"), (7, 6, "5", "0"),
    ]
    night = F.timestamp_add("DAY", F.col("night"), F.lit("2023-01-01 02:00:00").cast("timestamp_ntz"))
    exports = spark.createDataFrame(readings, "reading_id long, night int, temperature_2m string, rain string").select(
        "reading_id", night.alias("exported_at"), F.lit("2023-01-01T05:00").alias("time"), "temperature_2m", "rain",
        F.lit("0").alias("snowfall"), F.lit(None).cast("double").alias("cloud_cover"), F.lit("3").alias("wind_speed_10m"),
    )
    got = [
        (r["valid_from"].day - 1, r["valid_to"] and r["valid_to"].day - 1, r["exports"], r["temperature_C"], r["rain_mm"])
        for r in reading_versions(exports).orderBy("valid_from").collect()
    ]
    assert got == [(1, 4, 3, 5.0, 0.0), (4, 6, 2, 7.0, None), (6, None, 1, 5.0, 0.0)]
    newest = newest_readings(exports).first()
    assert (newest["temperature_C"], newest["rain_mm"]) == (5.0, 0.0)


def test_history_has_no_gaps(spark, folder):
    history = receipts.weather_reading_history(spark, folder).toPandas().sort_values(["hour_ts", "valid_from"])
    nights = spark.read.parquet(f"{folder}/weather_exports.parquet").where("exported_at IS NOT NULL")
    parsed = land_weather(nights).valid.select("hour_ts").distinct().count()
    assert history.hour_ts.nunique() == parsed == history.valid_to.isna().sum()
    following = history.groupby("hour_ts").valid_from.shift(-1)
    assert (following.isna() & history.valid_to.isna() | (following == history.valid_to)).all()
    values = history[list(WEATHER)].fillna(-999)
    same_hour = history.hour_ts == history.hour_ts.shift()
    assert not (same_hour & (values == values.shift()).all(axis=1)).any()


def test_receipts_per_hour(spark, folder):
    lines = {r["transaction_id"]: r["hour_ts"] for r in preparation.landed_sales(spark, folder).collect()}
    paid = dict(spark.read.parquet(f"{folder}/receipt_lines.parquet").select("transaction_id", "receipt_id").collect())
    hours = defaultdict(list)
    for line, hour in lines.items():
        hours[hour].append(paid.get(line))
    want = sorted((h, len({r for r in x if r is not None}), len(x), x.count(None)) for h, x in hours.items())
    assert sorted(tuple(r)[:4] for r in receipts.receipts_per_hour(spark, folder).collect()) == want


def test_more_lines_make_more_tasks(spark, folder, monkeypatch):
    want = sorted(tuple(r)[:4] for r in receipts.receipts_per_hour(spark, folder).collect())
    rows = sum(spark.read.parquet(f"{folder}/{name}.parquet").count() for name in ("shop_sales", "receipt_lines"))
    monkeypatch.setattr(receipts, "LINES_PER_TASK", rows // 6)
    hours = receipts.receipts_per_hour(spark, folder)
    plan = hours._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(transaction_id#\d+L, [78]\), REPARTITION_BY_NUM", plan)) == 1
    assert sorted(tuple(r)[:4] for r in hours.collect()) == want


def test_products_bought_together(spark, folder):
    paid = dict(spark.read.parquet(f"{folder}/receipt_lines.parquet").select("transaction_id", "receipt_id").collect())
    found = defaultdict(set)
    for line, product in spark.read.parquet(f"{folder}/shop_sales.parquet").select("transaction_id", "product_id").collect():
        if product is not None and paid.get(line) is not None:
            found[paid[line]].add(product)
    single = Counter(p for x in found.values() for p in x)
    pairs = Counter(pair for x in found.values() for pair in combinations(sorted(x), 2))
    want = {(a, b): (n, single[a], single[b], n * len(found) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    got = {(r[0], r[1]): tuple(r)[2:] for r in receipts.products_bought_together(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_large_baskets_give_every_pair_once(spark):
    sizes = [0, 1, 2, B.BLOCK, B.BLOCK + 1, 3 * B.BLOCK + 5]
    found = spark.createDataFrame([(i, list(range(n))) for i, n in enumerate(sizes)], "receipt_id long, products array<int>")
    got = B.product_pairs(found).groupBy("product_a", "product_b").count()
    want = Counter(pair for n in sizes for pair in combinations(range(n), 2))
    assert {(r[0], r[1]): r[2] for r in got.collect()} == want


def test_backtest_trains_on_the_past(spark, small_dir):
    small = ForestSettings(num_trees=3, max_depth=4)
    rows = orders.backtest_orders_forecast(spark, small_dir, small).orderBy("month_start").collect()
    hourly = {r["hour_ts"]: r["orders"] for r in preparation.hourly_orders_with_weather(spark, small_dir).collect()}
    hours = sorted(hourly)[24:]  # hours with 24 earlier ones
    months = sorted({(h.year, h.month) for h in hours})
    assert [(r["month_start"].year, r["month_start"].month) for r in rows] == months[1:]
    for r in rows:
        own = [h for h in hours if (h.year, h.month) == (r["month_start"].year, r["month_start"].month)]
        assert r["n_test"] == len(own)
        assert r["n_train"] == sum(h < own[0] for h in hours)
        assert 0 < r["n_scored"] <= sum(h - timedelta(days=7) in hourly for h in own)
        assert 0 < r["forest_mae"] and 0 < r["naive_mae"]
