"""Revenue, units and category shares, which repeated deliveries must not raise."""

import pytest

from demandcast.plans import hourly, preparation


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return preparation.landed_sales(spark, small_dir).toPandas()


def test_revenue_counts_each_line_once(spark, small_dir, lines):
    got = hourly.revenue_per_hour(spark, small_dir).toPandas()
    once = lines.drop_duplicates("transaction_id")
    assert not got.duplicated(["store_id", "hour_ts"]).any()
    assert len(got) == len(once[["store_id", "hour_ts"]].drop_duplicates())
    assert got.revenue.sum() == pytest.approx((once.transaction_qty * once.unit_price).sum())
    assert got.unpriced_lines.sum() == once.unit_price.isna().sum()


def test_units_count_each_line_once(spark, small_dir, lines):
    got = hourly.unit_demand_per_hour(spark, small_dir).toPandas()
    once = lines.drop_duplicates("transaction_id")
    assert got.units.sum() == once[once.product_category.notna()].transaction_qty.sum()
    counts = hourly.hourly_category_counts(spark, small_dir).toPandas()
    assert len(got) == len(counts) and got.demand.sum() == counts.demand.sum()


def test_category_shares_stay_within_one(spark, small_dir):
    got = hourly.store_category_demand_share(spark, small_dir).toPandas()
    by_shop = got.groupby(["store_id", "hour_ts"])
    assert (by_shop.size() == 4).all() and (by_shop.share.sum() <= 1 + 1e-9).all()
    counts = hourly.hourly_category_counts(spark, small_dir).toPandas()
    core = counts[counts.product_category.isin(got.product_category.unique())]
    assert got.demand.sum() == core.demand.sum()


def test_earlier_results_outlive_later_jobs(spark, small_dir):
    first = preparation.hourly_orders_with_weather(spark, small_dir)
    second = preparation.hourly_orders_with_weather(spark, small_dir)
    assert first.count() == second.count() > 0
