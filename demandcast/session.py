"""Session settings and the shared work folder of a run."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Session setting naming where jobs write their outputs.  When it is unset,
# outputs go under the cluster's checkpoint folder (spark.checkpoint.dir).
OUTPUT_DIR_CONF = "demandcast.output.dir"


def build_session(master: str | None = None, app_name: str = "demandcast", **conf) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces small shuffle partitions at run time,
    and splits skewed join partitions.  Pass ``spark.checkpoint.dir`` (a
    folder every executor can reach) for jobs that cut lineage or keep
    progress.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return root


def output_root(spark: SparkSession) -> str:
    """Folder for written outputs and job state.

    ``demandcast.output.dir`` when set, else a folder under the shared
    checkpoint folder (``spark.checkpoint.dir``), else one under the
    session's warehouse folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        shared = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(shared, "demandcast-output")


def _absolute(path: str) -> str:
    """``path`` independent of the working folder; URIs such as ``s3a://...`` are so already."""
    return path.rstrip("/") if "://" in path else os.path.abspath(path)


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Location of output ``name`` computed from the tables in ``data_dir``.

    Outputs of different input folders never overwrite each other.
    """
    tag = hashlib.sha1(_absolute(data_dir).encode("utf-8")).hexdigest()[:12]
    return os.path.join(output_root(spark), tag, name)
