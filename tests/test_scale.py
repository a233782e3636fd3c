"""Fits, joins and merges whose rows are spread over several partitions."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from statforge import session
from statforge.functions.scalar import to_numeric
from statforge.operators import describe, kernels, nearest
from statforge.operators.inference import logistic_newton
from statforge.operators.upsert import merge_latest, read_current
from statforge.plans.phones import FEATURES, svm_weights
from statforge.sources.csv import read_csv_inferred, write_csv
from statforge.streaming import health_stream


@pytest.mark.parametrize("rows_per_partition", [10_000, 250])
def test_logistic_fit_is_the_same_over_one_and_eight_partitions(spark, monkeypatch, rows_per_partition):
    monkeypatch.setattr(session.cached_for_iterations, "__defaults__", (rows_per_partition,))
    rng = np.random.default_rng(3)
    x = rng.normal(size=2000)
    y = (rng.random(2000) < 1 / (1 + np.exp(-(0.4 + 1.7 * x)))).astype(float)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    fit = logistic_newton(df, "y", {"x": F.col("x")})
    design, beta = np.stack([np.ones(2000), x], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        beta += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design, design.T @ (y - p))
    assert fit.n == 2000
    assert np.allclose(fit.coef, beta, atol=1e-8)


def test_svm_steps_are_the_same_over_one_and_eight_partitions(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, len(FEATURES)))
    rows = [(*map(float, r), float(r[0] > 0)) for r in x]
    df = spark.createDataFrame(rows, FEATURES + ["y"])
    one, n1 = svm_weights(df.coalesce(1), steps=15)
    eight, n8 = svm_weights(df.repartition(8), steps=15)
    assert n1 == n8 == 400
    assert np.allclose(one, eight, atol=1e-9)


@pytest.mark.parametrize("rows_per_partition", [10_000, 40])
def test_kernel_fit_reaches_the_optimum_over_any_partitions(spark, monkeypatch, rows_per_partition):
    monkeypatch.setattr(session.cached_for_iterations, "__defaults__", (rows_per_partition,))
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2))
    y = np.where(x[:, 0] + 0.3 * rng.normal(size=300) > 0, 1.0, -1.0)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")

    def plain(v):
        return v

    plain.dim = 2
    fit = kernels.fit_primal(df, ["a", "b"], "y", plain, "hinge", 1.0)

    def objective(w, b):
        return 0.5 * w @ w + np.maximum(0, 1 - y * (x @ w + b)).sum()

    w, b, best = np.zeros(2), 0.0, np.inf
    for t in range(1, 40_000):  # plain subgradient descent, slow but sure
        active = y * (x @ w + b) < 1
        w, b = w - (w - (y[active, None] * x[active]).sum(axis=0)) / (10 + t), b + y[active].sum() / (10 + t) / 10
        best = min(best, objective(w, b))
    assert objective(fit.w, fit.b) <= best * 1.005


def test_nearest_neighbours_of_many_values_take_linear_time(spark):
    n = 100_000
    left = spark.range(n).select((F.col("id") * 2.0).alias("v"))
    right = spark.range(n).select((F.col("id") * 2.0 + 1).alias("v"))
    start = time.time()
    for buckets in (1, 7):
        found = nearest.neighbours(left, right, "v", [], n_buckets=buckets)
        wrong = found.where((F.col("hi.v") != F.col("v") + 1) | (F.coalesce(F.col("lo.v"), F.col("v") - 1) != F.col("v") - 1))
        assert found.count() == n and wrong.count() == 0
    assert time.time() - start < 60


def test_one_row_per_measure_even_if_all_values_are_missing(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (4.0, None)], "a double, b double")
    rows = {r["measure"]: r for r in describe.mean_sd(df, ["a", "b"]).collect()}
    assert rows["b"]["n"] == 0 and rows["b"]["mean"] is None and rows["a"]["n"] == 3
    assert {r["measure"]: r["n"] for r in describe.skew_direction(df, ["a", "b"]).collect()} == {"a": 3, "b": 0}


def test_numbers_are_read_after_trimming_any_white_space(spark):
    df = spark.createDataFrame([("\t21.5 ",), ("7\r\n",), ("1 2",)], "t string")
    assert [r[0] for r in df.select(to_numeric("t")).collect()] == [21.5, 7.0, None]


def test_text_columns_of_a_csv_stay_as_written(spark, tmp_path):
    df = spark.createDataFrame([("0412", 1), ("0007", 2)], "code string, n int")
    write_csv(df, str(tmp_path / "t"))
    got = read_csv_inferred(spark, str(tmp_path / "t"), text=["code"])
    assert sorted(map(tuple, got.collect())) == [("0007", 2), ("0412", 1)]


def test_a_new_stream_adds_to_a_table_that_was_filled_before(spark, data_root, tmp_path):
    base = session.read_table(spark, f"{data_root}/sf0.01", "health_survey").select(*health_stream.COLUMNS)
    ids = [r[0] for r in base.select("respondent_id").distinct().orderBy("respondent_id").limit(20).collect()]
    table = str(tmp_path / "table")
    merge_latest(spark, table, base.where(F.col("respondent_id").isin(ids[:10])), health_stream.KEY, health_stream.ORDER)
    base.where(F.col("respondent_id").isin(ids[10:])).coalesce(1).write.parquet(str(tmp_path / "in" / "first"))
    health_stream.ingest_deliveries(spark, str(tmp_path / "in" / "*"), table, str(tmp_path / "progress"))
    assert sorted(r[0] for r in read_current(spark, table).select("respondent_id").collect()) == ids
