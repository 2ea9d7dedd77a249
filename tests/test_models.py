import numpy as np
import pytest
from pyspark.sql import functions as F
from demandcast.functions.numbers import clip_nonnegative, round_tenth
from demandcast.operators.linear import fit_linear, fit_standardizer, pairwise_products
from demandcast.operators.metrics import mae, mape, r2, rmse


def test_ols_and_ridge_golden(spark):
    df = spark.createDataFrame([(-1.0, 1.0), (1.0, 5.0)], "x double, y double")
    scaler = fit_standardizer(df, ["x"])
    design = {"x": scaler.column("x")}
    ols = fit_linear(df, design, {"y": F.col("y")})[(None, "y")]
    assert ols.weights == pytest.approx([2.0]) and ols.intercept == pytest.approx(3.0)
    ridge = fit_linear(df, design, {"y": F.col("y")}, alpha=1.0)[(None, "y")]
    assert ridge.weights == pytest.approx([4 / 3]) and ridge.intercept == pytest.approx(3.0)


def test_standardizer_golden(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    s = fit_standardizer(df, ["a", "b"])
    out = df.select(s.column("a").alias("a"), s.column("b").alias("b")).collect()
    assert sorted(r.a for r in out) == [-1.0, 1.0]
    nine = spark.createDataFrame([(9.0,)], "b double").select(s.column("b").alias("z")).first()
    assert nine.z == 4.0


def test_pairwise_products_golden(spark):
    row = spark.createDataFrame([(2.0, 3.0, 5.0)], "a double, b double, c double")
    cols = {n: F.col(n) for n in "abc"}
    got = row.select(*[c.alias(n) for n, c in {**cols, **pairwise_products(cols)}.items()]).first()
    assert list(got) == [2.0, 3.0, 5.0, 6.0, 10.0, 15.0]


def test_metrics_golden(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (4.0, 3.0), (5.0, 7.0)], "y double, p double")
    y, p = F.col("y"), F.col("p")
    got = df.agg(mae(y, p), rmse(y, p), r2(y, p), mape(y, p)).first()
    assert list(got) == pytest.approx([1.0, 1.224744871, 0.4, 0.4125])
    same = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "y double, p double")
    off = spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)], "y double, p double")
    assert same.agg(r2(y, p)).first()[0] == 1.0
    assert off.agg(r2(y, p)).first()[0] == 0.0


def test_rounding_and_clipping_golden(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (0.8500000000000001,), (-0.04,)], "x double")
    assert [r[0] for r in df.select(round_tenth(F.col("x"))).collect()] == [0.2, 0.4, 0.8, 0.0]
    assert str(df.select(round_tenth(F.col("x"))).collect()[3][0]) == "0.0"
    df = spark.createDataFrame([(-0.3,), (2.0,), (None,)], "x double")
    assert [r[0] for r in df.select(clip_nonnegative(F.col("x"))).collect()] == [0.0, 2.0, None]


def _lstsq_min_norm(z, y):
    zc = z - z.mean(axis=0)
    w = np.linalg.lstsq(zc, y - y.mean(), rcond=None)[0]
    return y.mean() - z.mean(axis=0) @ w, w
