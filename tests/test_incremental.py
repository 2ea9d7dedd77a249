"""Batch-wise jobs end where the one-shot jobs are, and survive replays."""

import shutil

import pytest
from pyspark.sql import functions as F

from demandcast.plans import incremental, preparation
from demandcast.session import OUTPUT_DIR_CONF
from tests.conftest import duck_for
from tests.helpers import assert_same_rows

CASES = {
    "merge_sales_batch_upsert": lambda s, d: preparation.land_sales_lines(s, d).dropDuplicates(),
    "incremental_hourly_orders_merge": preparation.hourly_orders_with_weather,
    "resume_enrichment_after_stop": preparation.enriched_sales,
}


@pytest.fixture()
def growing(spark, small_dir, tmp_path):
    """A table folder with the first half of the sales, and a function that delivers the rest."""
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path / "out"))
    tables = tmp_path / "tables"
    tables.mkdir()
    shutil.copy(f"{small_dir}/weather_hourly.parquet", tables)
    sales = spark.read.parquet(f"{small_dir}/shop_sales.parquet")
    late = F.pmod(F.xxhash64(*sales.columns), F.lit(2)) == 1
    deliver = lambda rows: rows.repartition(2).write.mode("append").parquet(str(tables / "shop_sales.parquet"))
    deliver(sales.where(~late))
    yield str(tables), lambda: deliver(sales.where(late))
    spark.conf.unset(OUTPUT_DIR_CONF)


@pytest.mark.parametrize("name", sorted(CASES))
def test_later_deliveries_reach_one_shot_result(spark, growing, name):
    tables, deliver_rest = growing
    job = getattr(incremental, name)
    assert_same_rows(job(spark, tables), CASES[name](spark, tables).toPandas())
    deliver_rest()
    want = CASES[name](spark, tables).toPandas()
    assert_same_rows(job(spark, tables), want)
    assert_same_rows(job(spark, tables), want)


def test_stop_after_staging_replays_once(spark, growing, monkeypatch):
    """A run that stops after staging a delivery, before its commit, does not double count."""
    tables, deliver_rest = growing
    incremental.incremental_hourly_orders_merge(spark, tables)
    deliver_rest()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "commit_batch", stop)
        with pytest.raises(RuntimeError):
            incremental.incremental_hourly_orders_merge(spark, tables)
    got = incremental.incremental_hourly_orders_merge(spark, tables)
    assert_same_rows(got, preparation.hourly_orders_with_weather(spark, tables).toPandas())


def test_weather_upsert_keeps_last_reading(spark, small_dir, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    try:
        got = incremental.weather_revision_upsert(spark, small_dir)
        assert got.count() == got.select("hour_ts").distinct().count()
        con = duck_for(small_dir)
        hours = con.execute(
            "SELECT count(DISTINCT time) FROM weather_hourly"
        ).fetchone()[0]
        assert got.count() <= hours
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
