"""Streaming jobs reach the batch results, also when the input arrives in several files."""

import os

import pytest
from pyspark.sql import functions as F

from demandcast.plans import hourly, preparation, reports, streams
from demandcast.session import OUTPUT_DIR_CONF
from demandcast.sources.tables import read_sales
from tests.helpers import assert_same_rows

PAIRS = {
    "stream_enrich_sales": preparation.enriched_sales,
    "stream_hourly_orders": preparation.hourly_orders_with_weather,
    "stream_hourly_category_demand": hourly.hourly_category_counts,
    "stream_hourly_variety": hourly.hourly_category_variety,
    "stream_top_products": reports.top_products_per_category,
    "stream_weather_coverage": reports.weather_join_misses,
}


@pytest.fixture(scope="module")
def chunked_dir(spark, small_dir, tmp_path_factory):
    """The small tables, with the sales split into four arrival files and late lines last."""
    folder = str(tmp_path_factory.mktemp("chunked"))
    sales = read_sales(spark, small_dir).withColumn("_pos", F.monotonically_increasing_id())
    for i in range(4):
        part = sales.filter(F.col("_pos") % 4 == i).drop("_pos")
        part.coalesce(1).write.mode("append").parquet(os.path.join(folder, "shop_sales.parquet"))
    for name in ("weather_hourly", "what_if_scenarios"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def test_stream_takes_a_single_file(spark, small_dir, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    try:
        got = streams.stream_hourly_orders(spark, small_dir)
        assert_same_rows(got, preparation.hourly_orders_with_weather(spark, small_dir).toPandas())
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_equals_batch(spark, small_dir, chunked_dir, name, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    try:
        got = getattr(streams, name)(spark, chunked_dir)
        want = PAIRS[name](spark, small_dir).toPandas()
        assert_same_rows(got, want)
        # A rerun resumes from the checkpoint and changes nothing.
        again = getattr(streams, name)(spark, chunked_dir)
        assert_same_rows(again, want)
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
