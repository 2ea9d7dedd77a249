"""Sketch-based variety and top products stay within their stated error of the exact jobs."""

import datetime

from pyspark.sql import functions as F

from demandcast.operators import hourly as H
from demandcast.operators import reports as R
from demandcast.plans import hourly, reports

WEATHER_DDL = "temperature_C double, rain_mm double, snow_cm double, cloud_cover_pct double, wind_speed_kmh double"


def _enriched(spark):
    """Made-up enriched lines: repeats, NULL names and categories, case and Unicode variants."""
    rows = []
    base = datetime.datetime(2023, 3, 1, 8)
    names = [f"Item {i}" for i in range(40)] + ["Café Latte", "Café Latte"]
    for h in range(6):
        ts = base + datetime.timedelta(hours=h)
        for i, name in enumerate(names[: 5 + 7 * h]):
            for _ in range(1 + (i % 3)):
                rows.append((ts, "Coffee", name, 10.0 + h, 0.0, 0.0, 50.0, None))
        rows.append((ts, "Coffee", None, 10.0, 0.0, 0.0, 50.0, 3.0))
        rows.append((ts, "coffee", "Item 1", 10.0, 1.0, 0.0, 50.0, 3.0))
        rows.append((ts, None, "Item 2", 10.0, 1.0, 0.0, 50.0, 3.0))
        rows.append((ts, "Tea", "Earl Grey", None, None, None, None, None))
    return spark.createDataFrame(
        rows, f"hour_ts timestamp_ntz, product_category string, product_detail string, {WEATHER_DDL}"
    )


def _check_variety(approx, exact):
    keys = ["sale_date", "hour_of_day", "product_category"]
    joined = approx.join(exact, keys, "full").collect()
    assert joined
    for row in joined:
        assert row["variety"] is not None and row["approx_variety"] is not None
        assert abs(row["approx_variety"] - row["variety"]) <= max(2, 0.15 * row["variety"])
    weather = ["temperature_C", "rain_mm", "snow_cm", "cloud_cover_pct", "wind_speed_kmh"]
    diff = approx.select(*keys, *weather).exceptAll(exact.select(*keys, *weather))
    assert diff.count() == 0


def _check_top(approx, enriched):
    counted = (
        enriched.filter(F.col("product_category").isin("Coffee", "Tea", "Drinking Chocolate", "Bakery"))
        .filter(F.col("product_detail").isNotNull())
        .groupBy("product_category", "product_detail")
        .count()
        .collect()
    )
    truth: dict[str, dict[str, int]] = {}
    for r in counted:
        truth.setdefault(r["product_category"], {})[r["product_detail"]] = r["count"]
    listed: dict[str, list] = {}
    for r in approx.collect():
        listed.setdefault(r["product_category"], []).append(r)
    assert set(listed) == set(truth)
    for cat, sales in truth.items():
        n = sum(sales.values())
        fifth = sorted(sales.values(), reverse=True)[: 5][-1]
        rows = sorted(listed[cat], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(5, len(sales)) + 1))
        for r in rows:
            assert abs(r["est_sales"] - sales[r["product_detail"]]) <= 0.001 * n
            assert sales[r["product_detail"]] >= fifth - 0.002 * n
        names = {r["product_detail"] for r in rows}
        for name, s in sales.items():
            if s > fifth + 0.002 * n:
                assert name in names
        order = [(-r["est_sales"], r["product_detail"]) for r in rows]
        assert order == sorted(order)


def test_approx_variety_on_built_rows(spark):
    enriched = _enriched(spark)
    _check_variety(H.approx_hourly_variety(enriched), H.hourly_category_variety(enriched))


def test_approx_variety_never_exceeds_rows(spark):
    enriched = _enriched(spark)
    groups = enriched.filter(F.col("product_category").isNotNull()).groupBy(
        F.to_date("hour_ts").alias("sale_date"), F.hour("hour_ts").alias("hour_of_day"), "product_category"
    ).count()
    joined = H.approx_hourly_variety(enriched).join(groups, ["sale_date", "hour_of_day", "product_category"])
    assert joined.filter(F.col("approx_variety") > F.col("count")).count() == 0


def test_approx_variety_on_tables(spark, small_dir):
    _check_variety(
        hourly.approx_hourly_variety(spark, small_dir), hourly.hourly_category_variety(spark, small_dir)
    )


def test_approx_top_products_on_built_rows(spark):
    enriched = _enriched(spark)
    _check_top(R.approx_top_products(enriched), enriched)


def test_approx_top_products_small_sketch_keeps_bounds(spark):
    """A sketch far smaller than the product list still meets the count bounds."""
    enriched = _enriched(spark)
    _check_top(R.approx_top_products(enriched, max_items_tracked=64), enriched)


def test_approx_top_products_on_tables(spark, small_dir):
    from demandcast.plans.preparation import enriched_sales

    _check_top(reports.approx_top_products(spark, small_dir), enriched_sales(spark, small_dir))
