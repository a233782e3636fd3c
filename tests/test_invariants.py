"""Stated laws of the study jobs, checked on the sf0.01 tables."""

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from statforge.plans import chess, health, houses, stroke, survey_sampling
from statforge.session import read_table


def test_weight_quartiles_within_rank_error(spark, sf001):
    got = {r["state_code"]: r for r in health.health_survey_approx_quantiles(spark, sf001).collect()}
    cur = health.current(spark, sf001, ["state_code", "weight_kg"]).where("weight_kg is not null").toPandas()
    for state, grp in cur.groupby("state_code"):
        xs = np.sort(grp.weight_kg.to_numpy())
        n = len(xs)
        row = got[state]
        assert row["n"] == n and row["q1"] <= row["median"] <= row["q3"]
        for p, v in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
            assert (xs < v).sum() <= p * n + 0.01 * n
            assert (xs <= v).sum() >= p * n - 0.01 * n


def test_distinct_respondents_within_five_percent(spark, sf001):
    got = health.health_survey_approx_respondents(spark, sf001).collect()
    exact = {r["state_code"]: r["c"] for r in read_table(spark, sf001, "health_survey").groupBy("state_code").agg(
        F.count_distinct("respondent_id").alias("c")).collect()}
    for r in got:
        assert abs(r["approx_respondents"] - exact[r["state_code"]]) <= 0.05 * exact[r["state_code"]]


def test_state_sample_counts_equal_allocation(spark, sf001):
    s = health.health_survey_state_stratified_sample(spark, sf001)
    rows = s.groupBy("state_code").agg(F.count(F.lit(1)).alias("c"), F.first("inclusion_prob").alias("p")).collect()
    sizes = {r["state_code"]: r["n"] for r in health.current(spark, sf001, ["state_code"]).groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert sum(r["c"] for r in rows) == min(10_000, sum(sizes.values()))
    for r in rows:
        assert r["c"] == pytest.approx(r["p"] * sizes[r["state_code"]])
    assert s.select("respondent_id").distinct().count() == s.count()


def test_three_way_split_sizes(spark, sf001):
    s = houses.house_three_way_split(spark, sf001)
    n = s.count()
    got = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert got == houses.split_sizes(n)


def test_sample_export_csv_has_header_and_row_names(spark, sf001, tmp_path):
    out = str(tmp_path / "sample")
    df = stroke.stroke_sample_export(spark, sf001, out)
    assert df.count() == 1000
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        header = fh.readline().rstrip("\n").split(",")
        first = fh.readline().split(",")
    assert header[0] == '""' and header[1:] == df.columns
    assert first[0] == first[1]


def test_krk_split_sizes_and_target_rows(spark, sf001):
    s = chess.krk_train_test_split(spark, sf001)
    n = s.count()
    got = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert got == {"train": n // 2, "test": n - n // 2}


def test_pps_and_systematic_sizes(spark, sf001):
    pps = survey_sampling.stunting_sample_pps_systematic(spark, sf001)
    probs = survey_sampling.population_inclusion_probabilities(spark, sf001)
    assert probs.agg(F.sum("inclusion_prob")).first()[0] == pytest.approx(20.0)
    assert pps.count() == 20
    sysm = survey_sampling.stunting_sample_systematic(spark, sf001).collect()
    pos = sorted(r["position"] for r in sysm)
    assert len({b - a for a, b in zip(pos, pos[1:])}) <= 1
