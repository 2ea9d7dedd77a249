"""Demand and variety models fitted to all hours so far, updated as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import CORE_CATEGORIES, WEATHER, target_name
from demandcast.operators import hourly as H
from demandcast.operators.linear import LinearModel
from demandcast.plans.deliveries import DeliveredTables
from demandcast.plans.demand import DEMAND_FEATURES, fit_demand_models
from demandcast.plans.variety import fit_variety_models
from demandcast.session import output_path
from demandcast.sources.sinks import write_and_read

COLUMNS = "model string, target string, feature string, coefficient double, hours bigint"


def _rows(model: str, target: str, fitted: LinearModel, constant: float | None) -> list[tuple]:
    """Coefficients of one target; one that never changes is its own intercept."""
    hours = int(fitted.extra.get("n", 0))
    if not hours:
        return []
    intercept, weights = fitted.intercept, fitted.weights
    if constant is not None:
        intercept, weights = constant, [0.0] * len(weights)
    pairs = [("intercept", intercept), *zip(fitted.features, weights)]
    return [(model, target, feature, float(value), hours) for feature, value in pairs]


def _constants(table: DataFrame, target: str, value: str) -> dict[str, float]:
    rows = table.groupBy(target).agg(F.min(value).alias("low"), F.max(value).alias("high")).where("low = high")
    return {r[0]: float(r["low"]) for r in rows.collect()}


def update_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in new sales and weather files and fit both kinds of models to all hours so far.

    Files are read once; what the models need of them is kept in hourly tables,
    which late sales and late weather correct.  The fits read those tables only.
    """
    tables = DeliveredTables(spark, data_dir, "models", keep_gone=True)
    tables.take_in()

    demand = H.demand_table(tables.read("category_counts")).dropna(subset=list(DEMAND_FEATURES)).cache()
    variety = H.variety_table(tables.read("category_variety")).cache()
    try:
        constant = _constants(demand, "product_category", "demand")
        rows = [
            row
            for category, fitted in fit_demand_models(demand, F.lit(True)).models.items()
            for row in _rows("demand", category, fitted, constant.get(category))
        ]
        names = [target_name(c) for c in CORE_CATEGORIES]
        long = variety.select(F.expr(f"stack({len(names)}, {', '.join(f'{n!r}, variety_{n}' for n in names)}) AS (target, n)"))
        constant = _constants(long, "target", "n")
        for name, fitted in fit_variety_models(variety.dropna(subset=list(WEATHER))).models.items():
            rows += _rows("variety", name, fitted, constant.get(name))
    finally:
        demand.unpersist()
        variety.unpersist()
    return write_and_read(spark, spark.createDataFrame(rows, COLUMNS), output_path(spark, data_dir, "models/linear"))
