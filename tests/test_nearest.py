"""Nearest-value joins and 1-D k-NN against brute force, ties included."""

import numpy as np
from statforge.operators.nearest import knn_mean_by_value, nearest_join


def test_example_keys(spark):
    right = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, 4.0)], "rk long, rv double")
    left = spark.createDataFrame([(10, 3.0), (11, 4.5)], "lk long, lv double")
    got = {r["lk"]: r["m_rk"] for r in nearest_join(left, right, "lv", "rv", "rk", prefix="m_").collect()}
    assert got == {10: 1, 11: 2}


def _brute(left, right):
    out = {}
    for lk, g, lv in left:
        cands = [(abs(lv - rv), rk) for rk, rg, rv in right if rg == g]
        out[lk] = min(cands)[1] if cands else None
    return out


def test_matches_brute_force_by_group(spark):
    rng = np.random.default_rng(7)
    right = [(int(i), int(rng.integers(0, 3)), float(rng.integers(0, 40)) / 2) for i in range(300)]
    left = [(int(1000 + i), int(rng.integers(0, 4)), float(rng.integers(-5, 50)) / 2) for i in range(200)]
    rdf = spark.createDataFrame(right, "rk long, g int, rv double")
    ldf = spark.createDataFrame(left, "lk long, g int, lv double")
    got = nearest_join(ldf, rdf, "lv", "rv", "rk", by=["g"], prefix="m_").collect()
    assert {r["lk"]: r["m_rk"] for r in got} == _brute(left, right)
    assert len(got) == len(left)


def test_lower_value_wins_midway(spark):
    right = spark.createDataFrame([(1, 1.0), (2, 3.0)], "rk long, rv double")
    left = spark.createDataFrame([(10, 2.0)], "lk long, lv double")
    got = nearest_join(left, right, "lv", "rv", "rk", tie="lower", prefix="m_").first()
    assert got["m_value"] == 1.0


def test_knn_means_match_brute_force(spark):
    rng = np.random.default_rng(11)
    train = [(int(i), float(rng.integers(0, 12)) / 2, float(rng.normal())) for i in range(120)]
    queries = sorted({float(rng.integers(-2, 14)) / 2 for _ in range(30)})
    tdf = spark.createDataFrame(train, "k long, x double, y double")
    qdf = spark.createDataFrame([(q,) for q in queries], "x double")
    got = {(r["x"], r["k"]): r["prediction"] for r in knn_mean_by_value(tdf, qdf, "x", "y", "k", 9).collect()}
    for q in queries:
        ranked = sorted(train, key=lambda t: (abs(q - t[1]), t[0]))
        for k in range(1, 10):
            assert abs(got[(q, k)] - np.mean([t[2] for t in ranked[:k]])) < 1e-12
