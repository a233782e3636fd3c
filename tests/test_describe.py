"""Descriptive statistics: worked examples and NumPy brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statforge.operators import describe, joins


def frame(spark, values, group="g"):
    return spark.createDataFrame([(group, float(v)) for v in values], "g string, x double")


@pytest.mark.parametrize(
    "method, values, want",
    [
        ("linear", [1, 2, 3, 4, 5, 10], (2.25, 3.5, 4.75)),
        ("hazen", [1, 2, 3, 4, 5, 10], (2.0, 3.5, 5.0)),
        ("hinges", [1, 2, 3, 4, 5, 10], (2.0, 3.5, 5.0)),
        ("linear", [1, 2, 3, 4, 5, 6, 20], (2.5, 4.0, 5.5)),
        ("hinges", [1, 2, 3, 4, 5, 6, 20], (2.5, 4.0, 5.5)),
        ("hazen", [1, 2, 3, 4, 5, 6, 20], (2.25, 4.0, 5.75)),
    ],
)
def test_quartile_rules(spark, method, values, want):
    q = describe.quantiles(frame(spark, values), "x", ["g"], method=method, names=["q1", "q2", "q3"]).first()
    assert (q["q1"], q["q2"], q["q3"]) == pytest.approx(want)


def test_box_whiskers_and_outliers(spark):
    df = frame(spark, [1, 2, 3, 4, 5, 6, 20])
    b = describe.box_stats(df, "x", ["g"], method="hazen").first()
    assert (b["low_whisker"], b["high_whisker"], b["n_outliers"]) == (1.0, 6.0, 1)
    out = describe.box_outliers(df, "x", ["g"], method="hazen").collect()
    assert [(r["x"], r["side"]) for r in out] == [(20.0, "high")]
    hinge = describe.box_stats(frame(spark, [1, 2, 3, 4, 5, 10]), "x", method="hinges").first()
    assert (hinge["low_whisker"], hinge["high_whisker"], hinge["n_outliers"]) == (1.0, 5.0, 1)


def test_quantiles_match_numpy_with_ties_and_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(f"g{i % 3}", float(v)) for i, v in enumerate(rng.integers(0, 20, 301))]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r["g"]: r for r in describe.quantiles(df, "x", ["g"], method="linear", names=["a", "b", "c"]).collect()}
    for g in ("g0", "g1", "g2"):
        xs = np.array([v for k, v in rows if k == g])
        assert [got[g]["a"], got[g]["b"], got[g]["c"]] == pytest.approx(list(np.percentile(xs, [25, 50, 75])))


def test_histogram_density_example(spark):
    df = frame(spark, [0.5, 0.6, 1.5, 1.6])
    got = sorted((r["bin_center"], r["density"]) for r in describe.histogram_density(df, "x", 1.0, ["g"]).collect())
    assert got == [(0.0, 0.25), (1.0, 0.5), (2.0, 0.25)]


def test_kernel_density_matches_numpy(spark):
    rng = np.random.default_rng(1)
    xs = np.round(rng.gamma(2.0, 3.0, 60), 1)
    out = describe.kernel_density(frame(spark, xs), "x", ["g"], points=512).orderBy("point").collect()
    n = len(xs)
    sd = xs.std(ddof=1)
    iqr = np.subtract(*np.percentile(xs, [75, 25]))
    bw = 0.9 * min(sd, iqr / 1.34) * n ** -0.2
    grid = np.linspace(xs.min(), xs.max(), 512)
    want = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / bw) ** 2).sum(1) / (n * bw * math.sqrt(2 * math.pi))
    assert len(out) == 512
    assert [r["x"] for r in out] == pytest.approx(list(grid))
    assert [r["density"] for r in out] == pytest.approx(list(want), rel=1e-9)


def test_pearson_null_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 2.0)], "a double, b double")
    r = df.agg(describe.pearson("a", "b").alias("r"), describe.complete_pairs("a", "b").alias("n")).first()
    assert r["n"] == 2 and r["r"] is None  # b is constant on the complete pairs


def test_skewness_and_direction(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 2, 10]], "x double")
    row = describe.skew_direction(df, ["x"]).first()
    xs = np.array([1, 1, 1, 2, 10.0])
    m2, m3 = ((xs - xs.mean()) ** 2).mean(), ((xs - xs.mean()) ** 3).mean()
    assert row["skewness"] == pytest.approx(m3 / m2**1.5) and row["direction"] == "right"
    const = spark.createDataFrame([(2.0,), (2.0,), (2.0,)], "x double")
    row = describe.skew_direction(const, ["x"]).first()
    assert row["skewness"] is None and row["direction"] == "none"


def test_strict_and_skipping_group_means(spark):
    df = spark.createDataFrame([(2010, 10.0), (2010, 20.0), (2011, 5.0), (2011, None)], "Year int, x double")
    got = {r["Year"]: r for r in describe.group_mean(df, ["Year"], ["x"]).collect()}
    assert got[2010]["mean_strict"] == 15.0 and got[2011]["mean_strict"] is None
    assert got[2011]["mean_skip"] == 5.0
    assert [r["Year"] for r in describe.group_mean(df, ["Year"], ["x"], skip_nulls=False).collect()] == [2010]


def test_results_survive_repartitioning(spark):
    rng = np.random.default_rng(5)
    rows = [(f"g{i % 4}", float(v)) for i, v in enumerate(rng.normal(size=400))]
    df = spark.createDataFrame(rows, "g string, x double")
    a = sorted(map(tuple, describe.box_stats(df, "x", ["g"]).collect()))
    b = sorted(map(tuple, describe.box_stats(df.repartition(7, F.rand(seed=1)), "x", ["g"]).collect()))
    assert a == b


def test_outliers_of_few_groups_are_found_without_moving_rows_by_group(spark, monkeypatch):
    monkeypatch.setattr(joins, "planned_bytes", lambda df: 2**60)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        df = spark.createDataFrame([(i % 2, float(i % 10)) for i in range(100)] + [(0, 99.0), (1, -99.0), (1, None)], "g int, v double")
        out = describe.box_outliers(df, "v", ["g"])
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in out.collect()} == {(0, 99.0, "high"), (1, -99.0, "low")}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
