"""Orders forecast: a regression forest over weather, calendar and recent orders.

The hourly series is split by time (the latest fifth is held out), the
forest is fitted once per session and state of the input files and reused by the
metric, importance and plotting jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import FOREST_WEATHER
from demandcast.functions.calendar import is_weekend
from demandcast.operators.file_log import input_stamp
from demandcast.operators.forest import ForestSettings, complete_rows, fit_forest, fit_side_by_side, importance_frame, predict_forest
from demandcast.operators.metrics import mae, r2, rmse
from demandcast.operators.reports import preview, rank_within
from demandcast.operators.series import chronological_split
from demandcast.plans.features import (
    FOREST_FEATURES,
    orders_features,
    rolling_store_orders,
    written_orders_by_store,
)
from demandcast.plans.preparation import hourly_orders_with_weather
from demandcast.session import output_path
from demandcast.sources.sinks import write_and_read
from demandcast.sources.tables import table_path

_FITTED: dict[tuple, tuple] = {}


def _split_features(spark: SparkSession, data_dir: str, include_current: bool) -> DataFrame:
    name = "orders/features" if include_current else "orders/features_no_leak"
    features = orders_features(hourly_orders_with_weather(spark, data_dir), include_current)
    return write_and_read(
        spark, chronological_split(features, "hour_ts"), output_path(spark, data_dir, name)
    )


def orders_forest(
    spark: SparkSession,
    data_dir: str,
    include_current: bool = True,
    settings: ForestSettings = ForestSettings(),
):
    """(model, split feature table) of the orders forest, fitted anew when the input files change."""
    inputs = [table_path(data_dir, name) for name in ("shop_sales", "weather_hourly")]
    key = (spark.sparkContext.applicationId, data_dir, include_current, settings)
    stamp = input_stamp(spark, inputs)
    if key not in _FITTED or _FITTED[key][2] != stamp:
        if key in _FITTED:
            _FITTED.pop(key)[1].unpersist()
        table = _split_features(spark, data_dir, include_current).cache()
        model = fit_forest(table.filter(F.col("split") == "train"), FOREST_FEATURES, "orders", settings)
        _FITTED[key] = (model, table, stamp)
    return _FITTED[key][:2]


def _test_forecast(spark: SparkSession, data_dir: str, include_current: bool) -> DataFrame:
    model, table = orders_forest(spark, data_dir, include_current)
    test = table.filter(F.col("split") == "test")
    return predict_forest(model, test, FOREST_FEATURES).select("hour_ts", "orders", "predicted")


def forecast_orders_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and forecast orders of every held-out hour."""
    return _test_forecast(spark, data_dir, True)


def orders_forest_no_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the orders forecast, with a rolling mean that excludes the predicted hour."""
    return _test_forecast(spark, data_dir, False)


def orders_forest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out MAE, RMSE and R2 of the orders forest, with split sizes."""
    _, table = orders_forest(spark, data_dir)
    sizes = table.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    ).first()
    scored = forecast_orders_forest(spark, data_dir).filter(F.col("predicted").isNotNull())
    y, p = F.col("orders").cast("double"), F.col("predicted")
    return scored.agg(
        F.lit(sizes["n_train"]).cast("bigint").alias("n_train"),
        F.lit(sizes["n_test"]).cast("bigint").alias("n_test"),
        mae(y, p).alias("mae"),
        rmse(y, p).alias("rmse"),
        r2(y, p).alias("r2"),
    )


def orders_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of the nine forest features, ranked."""
    model, _ = orders_forest(spark, data_dir)
    frame = importance_frame(spark, model, FOREST_FEATURES)
    return rank_within(frame, [], "importance", "feature", None).select(
        "feature", "importance", "rank"
    )


def orders_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 200 held-out hours with actual and forecast orders."""
    return preview(forecast_orders_forest(spark, data_dir), "hour_ts", 200)


def forecast_error_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error and bias of the orders forest for each hour of the day."""
    hour, off = F.col("hour_of_day"), F.col("predicted") - F.col("orders")
    scored = F.col("predicted").isNotNull()
    return (
        forecast_orders_forest(spark, data_dir)
        .withColumn("hour_of_day", F.hour("hour_ts"))
        .groupBy("hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.count("predicted").alias("n_scored"),
            F.avg(F.when(scored, F.col("orders"))).alias("mean_orders"),
            F.avg(F.abs(off)).alias("mae"),
            F.avg(off).alias("bias"),
        )
        .select(
            "hour_of_day",
            F.when(hour.between(7, 11), "morning")
            .when(hour.between(12, 17), "afternoon")
            .when(hour.between(18, 22), "evening")
            .otherwise("other")
            .alias("daypart"),
            "n_test", "n_scored", "mean_orders", "mae", "bias",
        )
    )


def orders_forest_per_store(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """One forest per shop, each held out on its own latest fifth of hours.

    The per-shop feature table is built and split for all shops at once;
    each shop's fit is an MLlib job over that shop's training rows.
    """
    by_store = written_orders_by_store(spark, data_dir)
    rolled = rolling_store_orders(by_store)
    weather = by_store.select("store_id", "hour_ts", *FOREST_WEATHER)
    ts = F.col("hour_ts")
    features = rolled.join(weather, ["store_id", "hour_ts"]).select(
        "store_id",
        "hour_ts",
        *FOREST_WEATHER,
        F.hour(ts).alias("hour_of_day"),
        F.weekday(ts).alias("day_of_week"),
        is_weekend(ts).alias("is_weekend"),
        "orders_lag_1h",
        "orders_mean_24h",
        "orders",
    )
    table = write_and_read(
        spark,
        chronological_split(features, "hour_ts", by=["store_id"]),
        output_path(spark, data_dir, "orders/store_features"),
    ).cache()
    stores = sorted(r[0] for r in table.select("store_id").distinct().collect())

    def forecast(store: int) -> DataFrame:
        mine = table.filter(F.col("store_id") == store)
        train = mine.filter(F.col("split") == "train")
        test = mine.filter(F.col("split") == "test")
        usable = complete_rows(train, [*FOREST_FEATURES, "orders"])
        if train.filter(usable).isEmpty():  # nothing to learn from; its hours keep their rows
            return test.withColumn("predicted", F.lit(None).cast("double"))
        return predict_forest(fit_forest(train, FOREST_FEATURES, "orders", settings), test, FOREST_FEATURES)

    parts = fit_side_by_side(spark, forecast, stores)
    if not parts:
        return table.limit(0).select("store_id", "hour_ts", "orders", F.lit(None).cast("double").alias("predicted"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("store_id", "hour_ts", "orders", "predicted")


def backtest_orders_forecast(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Error of the orders forest in each month when it knows the earlier months only.

    Next to it stands the error of repeating the orders of a week before.  Both
    count the same hours: those with all features and with sales a week before.
    """
    hourly = hourly_orders_with_weather(spark, data_dir)
    week_before = hourly.select(
        F.timestamp_add("HOUR", F.lit(7 * 24), F.col("hour_ts")).alias("hour_ts"), F.col("orders").alias("naive")
    )
    features = orders_features(hourly, include_current=False).join(week_before, "hour_ts", "left")
    complete = complete_rows(features, FOREST_FEATURES)
    table = write_and_read(
        spark,
        features.withColumn("month_start", F.trunc("hour_ts", "month")).withColumn(
            "scored", complete & F.col("naive").isNotNull()
        ),
        output_path(spark, data_dir, "orders/backtest"),
    ).cache()
    months = sorted(
        tuple(r)
        for r in table.groupBy("month_start")
        .agg(
            F.count(F.lit(1)),
            F.count_if("scored"),
            F.avg(F.when(F.col("scored"), F.abs(F.col("orders") - F.col("naive")))),
        )
        .collect()
    )

    def forest_error(month) -> float | None:
        train = table.where(F.col("month_start") < month)
        scored = table.where((F.col("month_start") == month) & F.col("scored"))
        if scored.isEmpty() or train.where(complete_rows(train, FOREST_FEATURES)).isEmpty():
            return None
        predicted = predict_forest(fit_forest(train, FOREST_FEATURES, "orders", settings), scored, FOREST_FEATURES)
        return predicted.agg(mae(F.col("orders").cast("double"), F.col("predicted"))).first()[0]

    errors = fit_side_by_side(spark, forest_error, [m[0] for m in months[1:]])
    rows, n_train = [], 0
    for (month, n_test, n_scored, naive_mae), before, forest_mae in zip(months[1:], months, errors):
        n_train += before[1]
        rows.append((month, n_train, n_test, n_scored, naive_mae, forest_mae))
    table.unpersist()
    return spark.createDataFrame(
        rows,
        "month_start date, n_train bigint, n_test bigint, n_scored bigint, naive_mae double, forest_mae double",
    )
