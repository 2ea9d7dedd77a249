"""One entry point that rebuilds every output, from raw inputs to scenario scores.

Steps run in dependency order.  Jobs that store their own table (landing,
enrichment, the hourly table, the demand and variety predictions) return
the written rows; the other outputs are written here under ``outputs/``.
Once the enriched table is written, the later steps read it instead of
joining the raw inputs again.  Every write overwrites, so a rerun replaces
earlier outputs, while the saved train/test splits are reused by the
forecast jobs as they always are.  Row counts come from the written tables, whose Parquet footers hold
them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandcast.plans import demand, orders, preparation, reports, variety
from demandcast.plans.preparation import REUSE_ENRICHED_CONF
from demandcast.session import output_path
from demandcast.sources.sinks import write_table

Job = Callable[[SparkSession, str], DataFrame]

# (output name, job, whether the job writes its own table), inputs first.
STEPS: tuple[tuple[str, Job, bool], ...] = (
    ("land_sales_lines", preparation.land_sales_lines, True),
    ("land_weather_hours", preparation.land_weather_hours, True),
    ("enrich_sales_with_weather", preparation.enrich_sales_with_weather, True),
    ("hourly_orders_with_weather", preparation.hourly_orders_with_weather, True),
    ("forecast_orders_forest", orders.forecast_orders_forest, False),
    ("forecast_demand_ols", demand.forecast_demand_ols, True),
    ("forecast_variety_ridge", variety.forecast_variety_ridge, True),
    ("top_products_per_category", reports.top_products_per_category, False),
    ("category_weather_correlations", reports.category_weather_correlations, False),
    ("score_demand_scenarios", demand.score_demand_scenarios, False),
    ("score_variety_scenarios", variety.score_variety_scenarios, False),
)


def refresh_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every output in order; one row per output with the rows written."""
    written: list[tuple[str, int]] = []
    before = spark.conf.get(REUSE_ENRICHED_CONF, None)
    spark.conf.set(REUSE_ENRICHED_CONF, "false")
    try:
        for name, job, writes_itself in STEPS:
            result = job(spark, data_dir)
            if not writes_itself:
                path = output_path(spark, data_dir, f"outputs/{name}")
                write_table(result, path)  # in place: a rerun replaces the earlier output
                result = spark.read.parquet(path)
            written.append((name, result.count()))
            if name == "enrich_sales_with_weather":
                spark.conf.set(REUSE_ENRICHED_CONF, "true")
    finally:
        if before is None:
            spark.conf.unset(REUSE_ENRICHED_CONF)
        else:
            spark.conf.set(REUSE_ENRICHED_CONF, before)
    return spark.createDataFrame(written, "output string, rows bigint")
