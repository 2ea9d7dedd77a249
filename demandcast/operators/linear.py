"""Standardisation and least-squares / ridge regression over DataFrames.

Fitting is one distributed aggregation: per target (and per group, for
long tables) Spark sums the feature cross-products, the feature-label
products and the counts.  Only those sums, ``p * (p + 3) / 2 + 2`` numbers
per target, reach the driver, which solves the small ``p x p`` system, as
MLlib's normal-equation solver does.  Predictions are plain Column
arithmetic, so scoring stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Relative size below which a centred feature counts as constant.
CONSTANT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Standardizer:
    """(x - mean) / scale per feature, with population standard deviation as scale."""

    means: dict[str, float]
    scales: dict[str, float]

    def column(self, name: str, source: Column | None = None) -> Column:
        src = F.col(name) if source is None else source
        return (src - F.lit(self.means[name])) / F.lit(self.scales[name])

    def columns(self, names: Sequence[str] | None = None, prefix: str = "") -> dict[str, Column]:
        return {prefix + n: self.column(n) for n in (names or list(self.means))}


def fit_standardizer(df: DataFrame, features: Sequence[str]) -> Standardizer:
    """Mean and population standard deviation of each feature over its non-null values.

    A constant feature gets scale 1, so it maps to 0 instead of failing.
    """
    row = df.agg(
        *[F.avg(F.col(f)).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(F.col(f)).alias(f"s_{i}") for i, f in enumerate(features)],
    ).first()
    means, scales = {}, {}
    for i, f in enumerate(features):
        means[f] = float(row[f"m_{i}"]) if row[f"m_{i}"] is not None else 0.0
        s = row[f"s_{i}"]
        scales[f] = float(s) if s not in (None, 0.0) and s > 0 else 1.0
    return Standardizer(means, scales)


def pairwise_products(columns: Mapping[str, Column], sep: str = " ") -> dict[str, Column]:
    """Products of every pair of distinct inputs, in input order; no squares."""
    names = list(columns)
    return {f"{a}{sep}{b}": columns[a] * columns[b] for a, b in combinations(names, 2)}


@dataclass
class LinearModel:
    """Intercept and weights of one fitted target."""

    target: str
    features: list[str]
    intercept: float
    weights: list[float]
    extra: dict = field(default_factory=dict)

    def prediction(self, design: Mapping[str, Column]) -> Column:
        """Column computing intercept + sum(weight * feature); NULL when a feature is NULL."""
        expr = F.lit(self.intercept)
        for name, w in zip(self.features, self.weights):
            expr = expr + F.lit(w) * design[name]
        return expr


def _solve(
    n: float,
    sx: np.ndarray,
    sxx: np.ndarray,
    sy: float,
    sxy: np.ndarray,
    alpha: float,
) -> tuple[float, np.ndarray]:
    """Intercept and weights from the sums, on centred data.

    ``alpha`` = 0 gives the minimum-norm least-squares solution (collinear
    features share weight); ``alpha`` > 0 the ridge solution with an
    unpenalised intercept.  Features that are constant on the rows get 0.
    """
    p = len(sx)
    if n <= 0:
        return float("nan"), np.full(p, np.nan)
    mean_x = sx / n
    mean_y = sy / n
    gram = sxx - n * np.outer(mean_x, mean_x)
    cross = sxy - n * mean_x * mean_y
    scale = max(1.0, float(np.max(np.abs(np.diag(gram)))) if p else 1.0)
    live = np.diag(gram) > CONSTANT_TOLERANCE * scale
    w = np.zeros(p)
    if live.any():
        g = gram[np.ix_(live, live)]
        c = cross[live]
        if alpha > 0:
            w[live] = np.linalg.solve(g + alpha * np.eye(len(c)), c)
        else:
            w[live] = np.linalg.pinv(g, rcond=1e-10, hermitian=True) @ c
    return float(mean_y - mean_x @ w), w


def fit_linear(
    df: DataFrame,
    design: Mapping[str, Column],
    labels: Mapping[str, Column],
    alpha: float = 0.0,
    group_col: str | None = None,
) -> dict[tuple, LinearModel]:
    """Fit one linear model per label (and per ``group_col`` value) in one pass.

    Rows with a NULL design value or label are left out.  Returns models
    keyed by ``(group, label)``; ``group`` is None without ``group_col``.
    """
    names = list(design)
    p = len(names)
    x = [design[n] for n in names]
    complete = F.lit(True)
    for c in [*x, *labels.values()]:
        complete = complete & c.isNotNull()
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i]).alias(f"sx_{i}") for i in range(p)]
    aggs += [F.sum(x[i] * x[j]).alias(f"sxx_{i}_{j}") for i in range(p) for j in range(i, p)]
    label_names = list(labels)
    for t, name in enumerate(label_names):
        y = labels[name].cast("double")
        aggs.append(F.sum(y).alias(f"sy_{t}"))
        aggs += [F.sum(y * x[i]).alias(f"sxy_{t}_{i}") for i in range(p)]
    rows = df.filter(complete)
    sums = (rows.groupBy(group_col).agg(*aggs) if group_col else rows.agg(*aggs)).collect()
    models = {}
    for r in sums:
        group = r[group_col] if group_col else None
        n = float(r["n"] or 0)
        sx = np.array([r[f"sx_{i}"] or 0.0 for i in range(p)], dtype=float)
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = r[f"sxx_{i}_{j}"] or 0.0
        for t, name in enumerate(label_names):
            sy = float(r[f"sy_{t}"] or 0.0)
            sxy = np.array([r[f"sxy_{t}_{i}"] or 0.0 for i in range(p)], dtype=float)
            b, w = _solve(n, sx, sxx, sy, sxy, alpha)
            models[(group, name)] = LinearModel(name, names, b, [float(v) for v in w], {"n": n})
    return models


def coefficient_frame(
    spark: SparkSession, models: Mapping[tuple, LinearModel], group_name: str
) -> DataFrame:
    """Long table of (group, feature, coefficient), intercept first."""
    rows = []
    for (group, label), m in models.items():
        key = group if group is not None else label
        rows.append((key, "intercept", float(m.intercept)))
        rows += [(key, f, float(w)) for f, w in zip(m.features, m.weights)]
    return spark.createDataFrame(
        rows, f"{group_name} string, feature string, coefficient double"
    )
