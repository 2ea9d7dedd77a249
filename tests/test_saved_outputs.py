"""Saved splits, CSV exports and stored tables over reruns, damage and new input."""

import glob
import math
import shutil

import pytest
from pyspark.sql import functions as F

from demandcast.operators.forest import ForestSettings
from demandcast.plans import orders, preparation, splits
from demandcast.session import OUTPUT_DIR_CONF
from demandcast.sources.sinks import current_version, read_csv_table, write_csv_table
from tests.helpers import assert_same_rows


@pytest.fixture()
def tables(spark, small_dir, tmp_path):
    """A copy of the sales and weather tables, with outputs of its own."""
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path / "out"))
    for name in ("shop_sales", "weather_hourly"):
        (tmp_path / "in" / f"{name}.parquet").mkdir(parents=True)
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path / "in" / f"{name}.parquet" / "a.parquet")
    yield str(tmp_path / "in")
    spark.conf.unset(OUTPUT_DIR_CONF)


def test_csv_keeps_text_and_numbers(spark, tmp_path):
    texts = ['a "b"', "\\", 'c\\"', "line\nbreak", "\r\n", "cr\ralone", "  outer ", "\ttab", ",", '"', "'", "é́", "#x", "NaN", "\\N"]
    rows = [(i, t, 0.1 * i, i % 2 == 0) for i, t in enumerate(texts)] + [(99, None, 1e-300, None)]
    df = spark.createDataFrame(rows, "id int, text string, number double, flag boolean").withColumn(
        "at", F.timestamp_add("SECOND", F.col("id"), F.lit("2023-01-01 05:06:07").cast("timestamp_ntz"))
    )
    write_csv_table(df, str(tmp_path / "csv"))
    back = read_csv_table(spark, str(tmp_path / "csv"), df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_saved_splits_are_reused_rebuilt_and_replaced(spark, tables):
    jobs = {
        "demand": (splits.reuse_or_build_demand_split, splits.demand_split_location),
        "variety": (splits.reuse_or_build_variety_split, splits.variety_split_location),
    }
    first = {name: job(spark, tables).toPandas() for name, (job, _) in jobs.items()}
    shutil.copy(f"{tables}/shop_sales.parquet/a.parquet", f"{tables}/shop_sales.parquet/b.parquet")
    for name, (job, location) in jobs.items():
        assert_same_rows(job(spark, tables), first[name])  # reused although the input grew
    sizes = {(r["dataset"], r["split"]): r["rows"] for r in splits.rebuild_saved_splits(spark, tables).collect()}
    for name, (job, location) in jobs.items():
        now = job(spark, tables)
        n = now.count()
        assert sizes[name, "test"] == now.where("split = 'test'").count() == math.ceil(n / 5)
        assert sizes[name, "train"] == n - math.ceil(n / 5)
        before = now.toPandas()
        # A damaged part: the split is built again, and gives every part the same rows.
        part = glob.glob(f"{current_version(spark, location(spark, tables))}/split=test/*.parquet")[0]
        with open(part, "wb") as file:
            file.write(b"no longer a table")
        assert_same_rows(job(spark, tables), before)
    assert sizes["demand", "train"] > 1.5 * (first["demand"].split == "train").sum()


def test_stopped_rebuild_leaves_the_old_split(spark, tables, monkeypatch):
    before = splits.reuse_or_build_demand_split(spark, tables).toPandas()
    shutil.copy(f"{tables}/shop_sales.parquet/a.parquet", f"{tables}/shop_sales.parquet/b.parquet")
    from demandcast.sources import sinks

    with monkeypatch.context() as patched:
        patched.setattr(sinks.time, "time_ns", lambda: 1 / 0)  # after the parts, before the pointer
        with pytest.raises(ZeroDivisionError):
            splits.rebuild_saved_splits(spark, tables)
    assert_same_rows(splits.reuse_or_build_demand_split(spark, tables), before)


def test_earlier_results_stay_readable(spark, tables):
    for job in (preparation.land_sales_lines, preparation.enrich_sales_with_weather):
        first = job(spark, tables)
        rows = first.count()
        assert job(spark, tables).count() == first.count() == rows


def test_forest_follows_new_sales(spark, tables):
    small = ForestSettings(num_trees=3, max_depth=4)
    model, table = orders.orders_forest(spark, tables, settings=small)
    again, _ = orders.orders_forest(spark, tables, settings=small)
    assert again is model
    assert abs(sum(model.featureImportances.toArray()) - 1) < 1e-9
    total = table.agg(F.sum("orders")).first()[0]
    shutil.copy(f"{tables}/shop_sales.parquet/a.parquet", f"{tables}/shop_sales.parquet/b.parquet")
    other, table = orders.orders_forest(spark, tables, settings=small)
    assert other is not model and table.agg(F.sum("orders")).first()[0] == 2 * total
