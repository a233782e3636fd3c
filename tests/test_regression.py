"""One-feature regressors and kernel machines against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from statforge.operators.kernels import HomogeneousPolyMap, LinearMap, PolyMap1D, RbfMap1D, fit_primal
from statforge.plans import chess
from statforge.operators.regression import bootstrap_forest_predictions, fit_polynomials, tree_predictions


def test_polynomial_matches_numpy_lstsq(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 20, 200)
    y = np.sin(x / 3) * 5 + rng.normal(scale=0.3, size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    fits = fit_polynomials(df, "x", "y", [3, 7])
    for d in (3, 7):
        coef = np.polyfit(x, y, d)
        got = np.array([r[0] for r in df.select(fits.predict(F.col("x"), d)).collect()])
        assert got == pytest.approx(np.polyval(coef, x), abs=1e-6)


def test_rank_deficient_polynomial_raises(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (1.0, 3.0)], "x double, y double")
    with pytest.raises(ValueError):
        fit_polynomials(df, "x", "y", [3])


def test_tree_predicts_group_means_and_nearest(spark):
    train = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0), (3.0, 10.0)], "x double, y double")
    q = spark.createDataFrame([(1.0,), (2.0,), (2.5,), (9.0,)], "x double")
    got = {r["x"]: r["prediction"] for r in tree_predictions(train, q, "x", "y").collect()}
    assert got == {1.0: 3.0, 2.0: 3.0, 2.5: 10.0, 9.0: 10.0}


def test_forest_of_one_value_is_exact(spark):
    train = spark.createDataFrame([(i, 2.0, 5.0) for i in range(20)], "k long, x double, y double")
    q = spark.createDataFrame([(2.0,), (7.0,)], "x double")
    got = bootstrap_forest_predictions(train, q, "x", "y", "k", 3, seed=1).collect()
    assert len(got) == 6 and all(r["prediction"] == 5.0 for r in got)


def test_feature_maps_reproduce_kernels():
    rng = np.random.default_rng(1)
    a = rng.uniform(0, 25, (30, 1))
    p = RbfMap1D(0.1)(a)
    assert p @ p.T == pytest.approx(np.exp(-0.1 * (a - a.T) ** 2), abs=1e-9)
    q = PolyMap1D(3, 1.0)(a)
    assert q @ q.T == pytest.approx((a @ a.T + 1) ** 3, rel=1e-9)
    x = rng.random((6, 10))
    h = HomogeneousPolyMap(10, 3, 0.3)(x)
    assert h @ h.T == pytest.approx((0.3 * x @ x.T) ** 3, rel=1e-9)


def _svr_objective(w, b, x, y, c=100.0, eps=0.1):
    return 0.5 * w * w + c * np.maximum(0, np.abs(y - (w * x + b)) - eps).sum()


def test_linear_svr_near_exact_optimum(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 10, 80)
    y = 0.8 * x + 1 + rng.normal(scale=0.5, size=80)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    model = fit_primal(df, ["x"], "y", LinearMap(1), "eps", 100.0, 0.1)
    got = _svr_objective(model.w[0], model.b, x, y)
    # exact: the objective is convex and piecewise quadratic; search w finely,
    # with b optimal at a breakpoint y_i - w x_i +/- eps
    best = np.inf
    for w in np.linspace(model.w[0] - 0.05, model.w[0] + 0.05, 401):
        bs = np.concatenate([y - w * x - 0.1, y - w * x + 0.1])
        best = min(best, min(_svr_objective(w, b, x, y) for b in bs))
    assert got <= best * 1.001


def test_hinge_svm_separates_planted_classes(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(200, 2))
    y = np.where(x[:, 0] + 0.5 * x[:, 1] > 0, 1.0, -1.0)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    model = fit_primal(df, ["a", "b"], "y", LinearMap(2), "hinge", 10.0, deltas=(0.5, 0.1, 0.02))
    acc = np.mean(np.sign(model.decision(x)) == y)
    assert acc >= 0.97


def test_polynomial_holds_outside_the_training_range(spark):
    train = spark.createDataFrame([(float(x), float(x**3 - 5 * x)) for x in range(11)], "x double, y double")
    fits = fit_polynomials(train, "x", "y", [3])
    found = spark.createDataFrame([(-4.0,), (12.0,)], "x double").select(fits.predict(F.col("x"), 3)).collect()
    assert [r[0] for r in found] == pytest.approx([-44.0, 1668.0], rel=1e-9)


def test_best_regressors_by_class_add_up_to_the_leaderboard(spark, sf001):
    errors = chess.class_errors(*chess._shared_split(spark, sf001, 42)).checkpoint()
    board = chess.regressor_leaderboard(errors).toPandas().set_index("family")
    assert board["n_candidates"].to_dict() == {"Polynomial": 5, "K-Neighbour": 9, "Decision Tree": 1, "Random Forest": 9, "Support Vector": 3}
    rows = chess.krk_split_rmse_by_class(spark, sf001).toPandas()
    assert set(rows["result"]) == {"two", "three", "four"} and rows.groupby("family")["n_test"].sum().nunique() == 1
    for family, own in rows.groupby("family"):
        assert set(own["best_param"]) == {board.loc[family, "best_param"]}
        assert (own["rmse"] ** 2 * own["n_test"]).sum() / own["n_test"].sum() == pytest.approx(board.loc[family, "best_rmse"] ** 2, rel=1e-6)


def network_rows(spark):
    rng = np.random.default_rng(8)
    x = rng.random((600, 2))
    rows = [(i, float(a), float(b), int(a > b), "test" if i % 5 == 0 else "train") for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(rows, "k long, a double, b double, y int, split string")
