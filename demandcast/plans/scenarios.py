"""What-if scenarios: the scores of both models side by side, and past hours like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.columns import CORE_CATEGORIES, WEATHER, target_name
from demandcast.functions.calendar import calendar_parts
from demandcast.functions.numbers import clip_nonnegative, round_tenth
from demandcast.operators.linear import fit_standardizer
from demandcast.plans.demand import demand_models
from demandcast.plans.hourly import hourly_category_counts
from demandcast.plans.preparation import orders_per_hour
from demandcast.plans.variety import DEFAULT_HOUR, time_features, variety_models
from demandcast.session import output_path
from demandcast.sources.sinks import write_and_read
from demandcast.sources.tables import read_scenarios

SIMILAR_HOURS = 10
DEMAND = {c: f"demand_{target_name(c)}" for c in CORE_CATEGORIES}
VARIETY = {c: f"variety_{target_name(c)}" for c in CORE_CATEGORIES}


def scenario_demand_variety_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand and variety scores of every scenario in one row, each with the hour it is for.

    Both models are plain expressions on the scenario's columns, so all scores
    come from one pass without a join.  A category that no demand model knows is NULL.
    """
    demand = demand_models(spark, data_dir)
    variety, _ = variety_models(spark, data_dir)
    hour = F.coalesce("hour_of_day", F.lit(DEFAULT_HOUR))
    design = demand.design({w: F.col(w) for w in WEATHER} | calendar_parts(F.col("sold_at")))
    time = time_features(hour)
    sold = {
        name: clip_nonnegative(demand.models[c].prediction(design)) if c in demand.models else F.lit(None).cast("double")
        for c, name in DEMAND.items()
    }
    varied = {name: clip_nonnegative(round_tenth(variety.raw(target_name(c), time))) for c, name in VARIETY.items()}

    def total(names: dict[str, str]):
        first, *others = map(F.col, names.values())
        return sum(others, first)

    scored = read_scenarios(spark, data_dir).select(
        "scenario_id", F.hour("sold_at").alias("demand_hour"), hour.alias("variety_hour"),
        *[c.alias(n) for n, c in (sold | varied).items()],
    )
    return scored.select(
        "scenario_id",
        "demand_hour", *DEMAND.values(), total(DEMAND).alias("demand_total"),
        "variety_hour", *VARIETY.values(), total(VARIETY).alias("variety_total"),
    )


def scenario_similar_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten past hours whose weather was most like each scenario's, at the same time of day.

    Past hours of one time of day form one list, which grows by one entry a day
    whatever the sales; each scenario sorts its list by distance, without a shuffle.
    Scenarios without a time or with a missing weather value have no rows.
    """
    of_category = [F.sum(F.when(F.col("product_category") == c, F.col("demand"))).alias(n) for c, n in DEMAND.items()]
    demand = hourly_category_counts(spark, data_dir).groupBy("hour_ts").agg(*of_category)
    past = orders_per_hour(spark, data_dir).dropna(subset=list(WEATHER)).join(demand, "hour_ts", "left")
    past = write_and_read(spark, past.fillna(0, list(DEMAND.values())), output_path(spark, data_dir, "scenarios/past_hours"))
    scales = fit_standardizer(past, WEATHER).scales
    told = ["hour_ts", "orders", *DEMAND.values()]
    by_time = past.groupBy(F.hour("hour_ts").alias("_hour")).agg(F.collect_list(F.struct(*told, *WEATHER)).alias("_past"))

    def compared(hour):
        squares = [((F.col(w) - hour[w]) / scales[w]) ** 2 for w in WEATHER]
        distance = F.round(F.sqrt(sum(squares[1:], squares[0])), 9)
        return F.struct(distance.alias("distance"), *[hour[n].alias(n) for n in told])

    nearest = F.slice(F.sort_array(F.transform("_past", compared)), 1, SIMILAR_HOURS)
    return (
        read_scenarios(spark, data_dir).dropna(subset=["sold_at", *WEATHER])
        .join(by_time, F.hour("sold_at") == F.col("_hour"))
        .select("scenario_id", F.posexplode(nearest).alias("place", "hour"))
        .select("scenario_id", (F.col("place") + 1).alias("rank"), "hour.hour_ts", "hour.distance", "hour.orders", *[f"hour.{n}" for n in DEMAND.values()])
    )
