"""Tables kept current over any spread of deliveries equal those made at once."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandcast.columns import ENRICHED_COLUMNS, WEATHER
from demandcast.plans import hourly, model_updates, preparation
from demandcast.session import OUTPUT_DIR_CONF

TABLES = ("shop_sales", "weather_hourly")
ONE_SHOT = {
    "enriched": (preparation.enriched_sales, ENRICHED_COLUMNS),
    "hourly_orders": (preparation.hourly_orders_with_weather, ("hour_ts", "orders", *WEATHER)),
    "category_counts": (hourly.hourly_category_counts, ("hour_ts", "product_category", "demand", *WEATHER)),
    "category_variety": (
        hourly.hourly_category_variety, ("sale_date", "hour_of_day", "product_category", "variety", *WEATHER)
    ),
}


@pytest.fixture()
def inbox(spark, small_dir, tmp_path):
    """A folder that receives files: deliver(table, parts, name) writes those of five parts of a table."""
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path / "out"))
    folder = tmp_path / "tables"
    for table in TABLES:
        (folder / f"{table}.parquet").mkdir(parents=True)

    def deliver(table, parts, name):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        day = F.col("transaction_date") if table == "shop_sales" else F.to_date(F.substring("time", 1, 10))
        rows = rows.where(day.isNull() | (day < "2023-01-08"))
        some = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(5)).isin(*parts))
        some.toPandas().to_parquet(folder / f"{table}.parquet" / name, coerce_timestamps="us")

    yield str(folder), deliver
    spark.conf.unset(OUTPUT_DIR_CONF)


def test_models_follow_deliveries(spark, inbox):
    """Files taken in may go; models of all hours equal a fit over one delivery of everything."""
    data_dir, deliver = inbox
    deliver("shop_sales", [0, 1, 2], "a.parquet")
    deliver("weather_hourly", [0, 1], "a.parquet")
    model_updates.update_linear_models(spark, data_dir)
    for table in TABLES:
        shutil.move(f"{data_dir}/{table}.parquet/a.parquet", f"{data_dir}/{table}-a.parquet")
    deliver("shop_sales", [3, 4], "b.parquet")
    deliver("weather_hourly", [2, 3, 4], "b.parquet")
    got = model_updates.update_linear_models(spark, data_dir).toPandas()
    for table in TABLES:
        shutil.move(f"{data_dir}/{table}-a.parquet", f"{data_dir}/{table}.parquet/a.parquet")

    counts = hourly.demand_table(spark, data_dir).dropna(subset=list(WEATHER)).toPandas()
    features = [*WEATHER, "hour_of_day", "day_of_week", "month"]
    spread = counts[features].std(ddof=0)
    z = (counts[features] - counts[features].mean()) / spread.where(spread > 0, 1)
    for category, rows in counts.groupby("product_category"):
        mine = got[(got.model == "demand") & (got.target == category)].set_index("feature")
        assert set(mine.index) == {"intercept", *features} and (mine.hours == len(rows)).all()
        predicted = mine.coefficient["intercept"] + z.loc[rows.index] @ mine.coefficient[features]
        design = np.c_[np.ones(len(rows)), z.loc[rows.index]]
        best = design @ np.linalg.lstsq(design, rows.demand, rcond=None)[0]
        assert np.allclose(predicted, best, atol=1e-6)
    assert set(got[got.model == "variety"].hours) == {counts.hour_ts.nunique()}
