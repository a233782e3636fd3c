"""Study jobs on small rows built here, with odd rows, against brute force."""

import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statforge.functions.scalar import triangle_area_points
from statforge.operators import upsert
from statforge.operators.upsert import latest_per_key, merge_latest, read_current
from statforge.plans import chess, houses, phones
from statforge.sources.csv import SHUFFLE_CLEANUP, write_table


# ------------------------------------------------------------------ phones


def lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_phone_line_quarantine_reasons(spark, tmp_path):
    good = "1203,0,2.2,0,4,1,37,0.9,174,3,14,390,1304,2128,16,12,5,1,0,0,2"
    raw = [
        good, good + "\r", ",".join(phones.FIELDS), "", "1,2,3", good.replace("2.2", "NA"),
        good.replace("174", "1.2.3"), good.replace("0.9", " 0.9 "),
    ]
    tagged = lines(spark, raw).select(F.lit("train").alias("source"), "line")
    valid = phones.quarantine_lines(tagged, str(tmp_path / "v"), str(tmp_path / "q"))
    rejected = spark.read.parquet(str(tmp_path / "q"))
    assert valid.count() == 3
    reasons = sorted(r["reason"] for r in rejected.collect())
    assert reasons == ["empty", "field_count", "not_numeric", "not_numeric", "not_numeric"]
    assert valid.count() + rejected.count() == len(raw)


def phone_rows(n, seed):
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        f = [int(rng.integers(500, 2000)), 1, round(float(rng.uniform(0.5, 3)), 1), 0, int(rng.integers(0, 10)), 1,
             int(rng.integers(2, 64)), round(float(rng.uniform(0.1, 1)), 1), int(rng.integers(80, 200)),
             int(rng.integers(1, 8)), int(rng.integers(0, 20)), int(rng.integers(0, 1900)), int(rng.integers(500, 2000)),
             int(rng.integers(256, 4000)), 10, 5, 10, 1, 0, 1]
        price = int(min(3, max(0, (f[0] + f[11] / 2) // 600 - 1)))
        out.append(",".join(str(v) for v in f + [price]))
    return out


def numeric_matrix(rows):
    idx = [0, 2, 4, 6, 7, 8, 9, 10, 11, 12]
    x = np.array([[float(r.split(",")[i]) for i in idx] for r in rows])
    y = np.array([1.0 if float(r.split(",")[20]) >= 1 else 0.0 for r in rows])
    return x, y


def test_phone_logistic_matches_numpy(spark):
    train, test = phone_rows(300, 1), phone_rows(100, 2)
    got = phones.logistic_job(lines(spark, train + ["junk"]), lines(spark, test + [""])).first()
    x, y = numeric_matrix(train)
    s = x.std(axis=0, ddof=1)
    w = np.zeros(10)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (p - y) / len(y) + 0.5 * s**2 * w
        h = (x * (p * (1 - p))[:, None]).T @ x / len(y) + 0.5 * np.diag(s**2)
        w -= np.linalg.solve(h, g)
    xt, yt = numeric_matrix(test)
    pred = (xt @ w > 0).astype(int)
    assert got["train_rows"] == 300 and got["test_rows"] == 100
    assert got["tp"] == int(((pred == 1) & (yt == 1)).sum()) and got["fp"] == int(((pred == 1) & (yt == 0)).sum())


def test_phone_svm_matches_numpy_loop(spark):
    train, test = phone_rows(200, 3), phone_rows(80, 4)
    got = phones.svm_job(lines(spark, train), lines(spark, test)).first()
    x, y = numeric_matrix(train)
    yp = 2 * y - 1
    w = np.zeros(10)
    for t in range(1, 101):
        act = yp * (x @ w) < 1
        g = -(x[act] * yp[act][:, None]).sum(0) / len(y)
        s = 1 / math.sqrt(t)
        new = w * (1 - 0.2 * s) - s * g
        stop = t >= 2 and np.linalg.norm(new - w) < 1e-3 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    xt, yt = numeric_matrix(test)
    pred = (xt @ w > 0).astype(int)
    assert (got["tp"], got["tn"]) == (int(((pred == 1) & (yt == 1)).sum()), int(((pred == 0) & (yt == 0)).sum()))


# ------------------------------------------------------------------ houses


def test_minmax_constant_and_nulls(spark):
    df = spark.createDataFrame([(2.0, 3.0), (4.0, 3.0), (6.0, None)], "a double, b double")
    got = houses.minmax_scale(df, ["a", "b"]).collect()
    assert [r["a"] for r in got] == [0.0, 0.5, 1.0]
    assert [r["b"] for r in got] == [0.0, 0.0, None]


def test_split_sizes():
    assert houses.split_sizes(100) == {"train": 70, "validation": 15, "test": 15}
    assert houses.split_sizes(7) == {"train": 4, "validation": 1, "test": 2}


# ------------------------------------------------------------------ upserts


def test_latest_per_key_and_idempotent_merge(spark, tmp_path):
    rows = [(1, 10, "a"), (1, 20, "b"), (1, 20, "b"), (2, 5, "c"), (3, 7, None)]
    df = spark.createDataFrame(rows, "k long, t long, v string")
    want = {(1, 20, "b"), (2, 5, "c"), (3, 7, None)}
    assert {tuple(r) for r in latest_per_key(df, ["k"], "t").collect()} == want
    table = str(tmp_path / "t")
    merge_latest(spark, table, df.where("t >= 10"), ["k"], "t")
    merge_latest(spark, table, df.where("t < 10"), ["k"], "t")
    merge_latest(spark, table, df.where("t = 10"), ["k"], "t")  # older delivery changes nothing
    assert {tuple(r) for r in read_current(spark, table).collect()} == want
    merge_latest(spark, table, df, ["k"], "t")  # a batch that is replayed changes nothing
    assert {tuple(r) for r in read_current(spark, table).collect()} == want


# ------------------------------------------------------------------ naive Bayes


# ------------------------------------------------------------------ chess


def test_triangle_area_examples(spark):
    df = spark.createDataFrame([(1, 1, 4, 1, 1, 5), (1, 1, 2, 2, 4, 4), (3, 3, 3, 3, 5, 1)], "a int, b int, c int, d int, e int, f int")
    got = [r[0] for r in df.select(triangle_area_points(("a", "b"), ("c", "d"), ("e", "f"))).collect()]
    assert got == [6.0, None, None]


def test_previous_class_example(spark, tmp_path):
    # made-up positions: three of class 'one' and two of class 'two'
    rows = [
        (1, "a", 1, "b", 1, "a", 3, "one"),   # area 1.0
        (2, "a", 1, "c", 1, "a", 3, "one"),   # area 2.0
        (3, "a", 1, "c", 1, "a", 3, "one"),   # area 2.0, later line
        (4, "a", 1, "d", 1, "a", 2, "two"),   # area 1.5: equally near 1.0 and 2.0
        (5, "a", 1, "a", 1, "a", 2, "two"),   # two pieces on one square: no area
    ]
    df = spark.createDataFrame(rows, chess.POSITIONS_SCHEMA)
    df.write.parquet(str(tmp_path / "krk_positions.parquet"))
    got = {r["line_no"]: (r["area"], r["true_value"], r["true_line_no"]) for r in chess.krk_previous_class_target(spark, str(tmp_path)).collect()}
    assert got == {4: (1.5, 1.0, 1)}


def test_latest_per_key_sorts_only_what_is_dealt_by_key(spark):
    df = spark.range(100).selectExpr("id % 10 as k", "id as t", "cast(id as string) as v")
    plan = latest_per_key(df, ["k"], "t")._jdf.queryExecution().sparkPlan().toString()
    # plans list the last step first: nothing is aggregated before rows are dealt out
    assert plan.rindex("Aggregate") < plan.index("Exchange")


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    def shuffle_files():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP)
    table = write_table(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), str(tmp_path / "t"))
    assert {tuple(r) for r in table.collect()} == {(k, 143 if k < 6 else 142) for k in range(7)}
    for _ in range(50):
        if shuffle_files() <= before:
            break
        time.sleep(0.1)
    assert shuffle_files() <= before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_latest_per_key_deals_large_tables_to_more_tasks(spark, tmp_path, monkeypatch):
    rows = [(k, t, f"{k}-{t}") for k in range(500) for t in range(3)]
    deliveries = write_table(spark.createDataFrame(rows, "k int, t int, v string"), str(tmp_path / "t"))
    monkeypatch.setattr(upsert, "TASK_BYTES", 200)
    latest = latest_per_key(deliveries, ["k"], "t")
    assert latest.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert {tuple(r) for r in latest.collect()} == {(k, 2, f"{k}-2") for k in range(500)}
