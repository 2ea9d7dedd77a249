"""Regression forests with MLlib, fitted on the rows whose features are complete."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool
from typing import TypeVar

from pyspark import inheritable_thread_target

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


TRAINING_PARTITIONS = 8
# Forests fitted side by side: each is a series of short jobs, which leave a cluster half idle.
FITS_AT_ONCE = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def fit_side_by_side(
    spark: SparkSession, fit: Callable[[Item], Result], items: Sequence[Item], at_once: int = FITS_AT_ONCE
) -> list[Result]:
    """``fit`` of each item, in order, with a bounded number of fits running together."""
    if not items:
        return []
    with ThreadPool(min(at_once, len(items))) as pool:
        return pool.map(inheritable_thread_target(spark)(fit), items, chunksize=1)


@dataclass(frozen=True)
class ForestSettings:
    """Forest size and stopping rules.

    MLlib has no minimum node size for splitting; ``min_instances_per_node``
    (rows per child) is the closest rule, and with 3 no node under 6 rows
    splits.  Trees see a bootstrap sample and try every feature.
    """

    num_trees: int = 300
    max_depth: int = 15
    min_instances_per_node: int = 3
    seed: int = 42
    max_bins: int = 32
    max_memory_mb: int = 1024


def complete_rows(df: DataFrame, features: Sequence[str]):
    ok = F.lit(True)
    for f in features:
        ok = ok & F.col(f).isNotNull()
    return ok


def fit_forest(
    train: DataFrame, features: Sequence[str], label: str, settings: ForestSettings = ForestSettings()
) -> RandomForestRegressionModel:
    """Fit a regression forest on the training rows without NULL features."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    # Bootstrap samples follow partitions and row order.  A fixed number of
    # partitions dealt and sorted by value gives the same forest on any cluster.
    order = [*features, label]
    rows = assembler.transform(
        train.filter(complete_rows(train, features))
        .withColumn(label, F.col(label).cast("double"))
        .repartition(TRAINING_PARTITIONS, *order)
        .sortWithinPartitions(*order)
    )
    forest = RandomForestRegressor(
        featuresCol="_features",
        labelCol=label,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_instances_per_node,
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        bootstrap=True,
        maxBins=settings.max_bins,
        seed=settings.seed,
        cacheNodeIds=True,
        maxMemoryInMB=settings.max_memory_mb,
    )
    return forest.fit(rows)


def predict_forest(
    model: RandomForestRegressionModel, df: DataFrame, features: Sequence[str], out: str = "predicted"
) -> DataFrame:
    """Append ``out``; rows with a NULL feature get NULL instead of a prediction."""
    ok = complete_rows(df, features)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    scored = model.setFeaturesCol("_features").setPredictionCol(out).transform(
        assembler.transform(df.filter(ok))
    ).drop("_features")
    missing = df.filter(~ok).withColumn(out, F.lit(None).cast("double"))
    return scored.unionByName(missing)


def importance_frame(
    spark: SparkSession, model: RandomForestRegressionModel, features: Sequence[str]
) -> DataFrame:
    """(feature, importance) of a fitted forest; importances sum to 1."""
    values = model.featureImportances.toArray()
    rows = [(f, float(values[i])) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, importance double")
