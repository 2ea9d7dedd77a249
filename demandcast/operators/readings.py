"""Weather readings that are exported again and revised later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.columns import WEATHER
from demandcast.operators.landing import parsed_weather_columns, weather_row_is_valid


def parsed_readings(exports: DataFrame) -> DataFrame:
    """Readings that parse, with ``hour_ts``, ``exported_at``, ``reading_id`` and the five values."""
    return exports.filter(weather_row_is_valid()).select("exported_at", "reading_id", *parsed_weather_columns())


def newest_readings(exports: DataFrame) -> DataFrame:
    """The values of each hour as exported last; an unknown export time is the oldest.

    The largest ``reading_id`` decides between equal times.  Values are taken as
    they are: an older reading never fills a gap.
    """
    newest = F.max_by(F.struct(*WEATHER), F.struct("exported_at", "reading_id")).alias("reading")
    return parsed_readings(exports).groupBy("hour_ts").agg(newest).select("hour_ts", "reading.*")


def reading_versions(exports: DataFrame) -> DataFrame:
    """Each hour's weather over time: successive equal readings form one version.

    ``valid_from`` is the export that brought the version and ``valid_to`` the one
    that replaced it, NULL for the current version.  Readings without an export
    time are left out.
    """
    values = F.struct("reading_id", *WEATHER)
    readings = (
        parsed_readings(exports)
        .where(F.col("exported_at").isNotNull())
        .groupBy("hour_ts", "exported_at")
        .agg(F.max_by(values, "reading_id").alias("r"))
        .select("hour_ts", "exported_at", *[F.col(f"r.{w}").alias(w) for w in WEATHER])
    )
    in_time = Window.partitionBy("hour_ts").orderBy("exported_at")
    changed = F.row_number().over(in_time) == 1
    for w in WEATHER:
        changed = changed | ~F.col(w).eqNullSafe(F.lag(w).over(in_time))
    versions = (
        readings.withColumn("changed", changed.cast("int"))
        .withColumn("version", F.sum("changed").over(in_time))
        .groupBy("hour_ts", "version")
        .agg(
            F.min("exported_at").alias("valid_from"),
            F.count(F.lit(1)).alias("exports"),
            F.min_by(F.struct(*WEATHER), "exported_at").alias("r"),
        )
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("hour_ts").orderBy("valid_from"))
    return versions.select("hour_ts", "valid_from", next_from.alias("valid_to"), "exports", "r.*")
