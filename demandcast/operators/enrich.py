"""Attaching the hour's weather to sales lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandcast.columns import ENRICHED_COLUMNS, WEATHER


def join_weather(sales: DataFrame, weather: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Left equi-join of landed sales lines to landed weather rows on ``hour_ts``.

    A line appears once per weather row of its hour, or once with NULL
    weather when the hour has none; no earlier or later hour fills a gap and
    a NULL hour never matches.  ``keep`` names further columns of the sales to
    return.  Spark broadcasts the weather side while it is
    under its size threshold; beyond that both sides are shuffled, and a crowded
    hour is split at run time.
    """
    return sales.join(weather.select("hour_ts", *WEATHER), on="hour_ts", how="left").select(
        *ENRICHED_COLUMNS, *keep
    )
