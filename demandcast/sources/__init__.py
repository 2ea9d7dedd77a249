"""Readers and writers of the workload's tables."""

from demandcast.sources.tables import (
    read_sales,
    read_scenarios,
    read_weather_export,
    table_path,
)

__all__ = ["read_sales", "read_scenarios", "read_weather_export", "table_path"]
