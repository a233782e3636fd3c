"""Logistic inference against closed forms and a NumPy Newton fit."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statforge.operators import inference


def two_by_two(spark):
    # x = 0: 10 positive of 40; x = 1: 20 positive of 40
    rows = [(0.0, 1)] * 10 + [(0.0, 0)] * 30 + [(1.0, 1)] * 20 + [(1.0, 0)] * 20
    return spark.createDataFrame(rows, "x double, y int")


def test_two_by_two_closed_form(spark):
    fit = inference.logistic_newton(two_by_two(spark), "y", {"x": F.col("x")})
    table = {r["term"]: r for r in inference.coefficient_table(spark, fit).collect()}
    assert table["intercept"]["estimate"] == pytest.approx(-math.log(3), abs=1e-6)
    x = table["x"]
    assert x["estimate"] == pytest.approx(math.log(3), abs=1e-6)
    assert x["std_error"] == pytest.approx(0.4830, abs=1e-4)
    assert x["p_value"] == pytest.approx(0.0229, abs=1e-4)
    assert x["odds_ratio"] == pytest.approx(3.0, abs=1e-6)
    assert (x["or_low"], x["or_high"]) == pytest.approx((1.1640, 7.7320), abs=1e-3)
    wald = inference.wald_test(spark, fit, ["x"]).first()
    assert wald["chi2"] == pytest.approx(5.1726, abs=1e-3)


def test_matches_numpy_newton_and_fitted_sum(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 2))
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.5 + x @ np.array([1.0, -0.7]))))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, y int")
    fit = inference.logistic_newton(df, "y", {"a": F.col("a"), "b": F.col("b")})
    xd = np.column_stack([np.ones(400), x])
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-xd @ beta))
        beta += np.linalg.solve((xd * (p * (1 - p))[:, None]).T @ xd, xd.T @ (y - p))
    assert fit.coef == pytest.approx(beta, abs=1e-8)
    p = 1 / (1 + np.exp(-xd @ beta))
    cov = np.linalg.inv((xd * (p * (1 - p))[:, None]).T @ xd)
    assert fit.covariance() == pytest.approx(cov, rel=1e-6)
    total = df.select(fit.probability().alias("p")).agg(F.sum("p")).first()[0]
    assert total == pytest.approx(y.sum(), abs=1e-6)


def test_chi_square_tail_with_four_degrees(spark):
    for x in (0.5, 3.0, 9.49, 20.0):
        assert inference.chi2_upper_tail(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-12)
    assert inference.chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-7)


def test_separation_and_single_class_raise(spark):
    sep = spark.createDataFrame([(0.0, 0), (1.0, 0), (2.0, 1), (3.0, 1)], "x double, y int")
    with pytest.raises(ValueError):
        inference.logistic_newton(sep, "y", {"x": F.col("x")})
    one = spark.createDataFrame([(0.0, 1), (1.0, 1)], "x double, y int")
    with pytest.raises(ValueError):
        inference.logistic_newton(one, "y", {"x": F.col("x")})


def test_penalised_fit_matches_numpy(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 3)) * np.array([1.0, 10.0, 0.1])
    y = (rng.random(300) < 0.6).astype(int)
    df = spark.createDataFrame([tuple(map(float, r)) + (int(c),) for r, c in zip(x, y)], "a double, b double, c double, y int")
    lam = np.array([0.25, 0.5, 1.0])
    fit = inference.logistic_newton(df, "y", {n: F.col(n) for n in "abc"}, intercept=False, penalty=lam)
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (p - y) / 300 + 2 * lam * w
        h = (x * (p * (1 - p))[:, None]).T @ x / 300 + 2 * np.diag(lam)
        w -= np.linalg.solve(h, g)
    assert fit.coef == pytest.approx(w, abs=1e-10)


def test_fits_outside_folds_equal_separate_fits(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(600, 2))
    y = (rng.random(600) < 1 / (1 + np.exp(-(x @ np.array([1.0, -0.7]) - 0.5)))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c), i % 4 + 1) for i, ((a, b), c) in enumerate(zip(x, y))], "a double, b double, y int, fold int")
    features = {"a": F.col("a"), "b": F.col("b")}
    beta = inference.logistic_without_folds(df, "y", features, "fold", 4)
    for fold in range(1, 5):
        alone = inference.logistic_newton(df.where(F.col("fold") != fold), "y", features)
        assert beta[fold - 1] == pytest.approx(alone.coef, abs=1e-9)
        own = df.where(F.col("fold") == fold).select(alone.probability().alias("p"), inference.fold_probability(features, beta, "fold").alias("q"))
        assert all(r["p"] == pytest.approx(r["q"], abs=1e-9) for r in own.collect())


def test_folds_without_one_class_are_an_error(spark):
    df = spark.createDataFrame([(float(i), int(i == 3), i % 2 + 1) for i in range(10)], "x double, y int, fold int")
    with pytest.raises(ValueError):
        inference.logistic_without_folds(df, "y", {"x": F.col("x")}, "fold", 2)
