"""Every job with a fully determined result against its DuckDB statement."""

import os

import pytest

from demandcast.plans import features, hourly, preparation, reports, splits
from demandcast.plans import reference_sql as S
from tests.conftest import data_root, duck_for
from tests.helpers import assert_same_rows

EXACT = {
    "land_sales_lines": (preparation.land_sales_lines, S.LAND_SALES_LINES_SQL),
    "land_weather_hours": (preparation.land_weather_hours, S.LAND_WEATHER_HOURS_SQL),
    "enrich_sales_with_weather": (
        preparation.enrich_sales_with_weather,
        S.ENRICH_SALES_WITH_WEATHER_SQL,
    ),
    "hourly_orders_with_weather": (
        preparation.hourly_orders_with_weather,
        S.HOURLY_ORDERS_WITH_WEATHER_SQL,
    ),
    "dedupe_sales_lines": (preparation.dedupe_sales_lines, S.DEDUPE_SALES_LINES_SQL),
    "hourly_category_counts": (hourly.hourly_category_counts, S.HOURLY_CATEGORY_COUNTS_SQL),
    "hourly_weather_features": (hourly.hourly_weather_features, S.HOURLY_WEATHER_FEATURES_SQL),
    "demand_table": (hourly.demand_table, S.DEMAND_TABLE_SQL),
    "hourly_category_variety": (hourly.hourly_category_variety, S.HOURLY_CATEGORY_VARIETY_SQL),
    "variety_table": (hourly.variety_table, S.VARIETY_TABLE_SQL),
    "hourly_orders_by_store": (hourly.hourly_orders_by_store, S.HOURLY_ORDERS_BY_STORE_SQL),
    "weekend_weekday_orders": (hourly.weekend_weekday_orders, S.WEEKEND_WEEKDAY_ORDERS_SQL),
    "monthly_category_demand": (hourly.monthly_category_demand, S.MONTHLY_CATEGORY_DEMAND_SQL),
    "weather_band_demand": (hourly.weather_band_demand, S.WEATHER_BAND_DEMAND_SQL),
    "rainy_hour_demand_lift": (hourly.rainy_hour_demand_lift, S.RAINY_HOUR_DEMAND_LIFT_SQL),
    "daypart_category_mix": (hourly.daypart_category_mix, S.DAYPART_CATEGORY_MIX_SQL),
    "hourly_orders_preview": (hourly.hourly_orders_preview, S.HOURLY_ORDERS_PREVIEW_SQL),
    "sales_quality_report": (reports.sales_quality_report, S.SALES_QUALITY_REPORT_SQL),
    "weather_quality_report": (reports.weather_quality_report, S.WEATHER_QUALITY_REPORT_SQL),
    "weather_join_misses": (reports.weather_join_misses, S.WEATHER_JOIN_MISSES_SQL),
    "repeated_weather_hours": (reports.repeated_weather_hours, S.REPEATED_WEATHER_HOURS_SQL),
    "category_spelling_clashes": (
        reports.category_spelling_clashes,
        S.CATEGORY_SPELLING_CLASHES_SQL,
    ),
    "top_products_per_category": (
        reports.top_products_per_category,
        S.TOP_PRODUCTS_PER_CATEGORY_SQL,
    ),
    "store_top_products": (reports.store_top_products, S.STORE_TOP_PRODUCTS_SQL),
    "product_frequency": (reports.product_frequency, S.PRODUCT_FREQUENCY_SQL),
    "category_weather_correlations": (
        reports.category_weather_correlations,
        S.CATEGORY_WEATHER_CORRELATIONS_SQL,
    ),
    "forest_input_features": (features.forest_input_features, S.FOREST_INPUT_FEATURES_SQL),
    "orders_time_split": (features.orders_time_split, S.ORDERS_TIME_SPLIT_SQL),
    "store_rolling_orders": (features.store_rolling_orders, S.STORE_ROLLING_ORDERS_SQL),
    "split_overview": (splits.split_overview, S.SPLIT_OVERVIEW_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(EXACT))
def test_job_matches_duckdb(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql = EXACT[name]
    got = job(spark, data_dir)
    want = duck_for(data_dir).execute(sql).df()
    assert_same_rows(got, want)
