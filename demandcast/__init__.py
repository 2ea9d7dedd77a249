"""Weather-aware hourly demand analytics on Apache Spark.

The package turns till exports of a chain of coffee shops and an hourly
weather export into hourly demand tables, forecasts and reports.  Every
step is a DataFrame transformation, so the same code runs on a laptop
session and on a large cluster:

* ``demandcast.sources``   reading inputs (Parquet, CSV, spreadsheet exports)
* ``demandcast.functions`` Column-level helpers (parsing, calendar, rounding)
* ``demandcast.operators`` DataFrame -> DataFrame building blocks
* ``demandcast.plans``     end-to-end jobs that read, compute and write
* ``demandcast.streaming`` Structured Streaming versions of the hourly jobs
"""

__version__ = "0.1.0"
