"""Sampling designs: worked examples, exact sizes and partitioning invariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statforge.operators import sampling
from statforge.operators.ordering import row_index


def test_inclusion_probabilities_example(spark):
    df = spark.createDataFrame([(i + 1, a) for i, a in enumerate([0, 1, 1, 2, 16])], "id long, a int")
    got = [r["inclusion_prob"] for r in sampling.inclusion_probabilities(df, "a", 3).orderBy("id").collect()]
    assert got == pytest.approx([0, 0.5, 0.5, 1, 1])


def test_negative_size_is_an_error(spark):
    df = spark.createDataFrame([(1, -1), (2, 3)], "id long, a int")
    with pytest.raises(ValueError):
        sampling.inclusion_probabilities(df, "a", 1)


def test_pps_systematic_example(spark):
    df = spark.createDataFrame([(i + 1, a) for i, a in enumerate([0, 1, 1, 2, 16])], "id long, a int")
    got = sampling.sample_pps_systematic(df, "a", 3, ["id"], seed=1, u=0.25).orderBy("id").collect()
    assert [r["id"] for r in got] == [2, 4, 5]


def test_pps_systematic_size_and_certainty(spark):
    rng = np.random.default_rng(2)
    sizes = rng.integers(0, 4, 400)
    sizes[7] = 400  # one unit large enough to be taken for certain
    df = spark.createDataFrame([(i, int(a)) for i, a in enumerate(sizes)], "id long, a int").repartition(4)
    got = sampling.sample_pps_systematic(df, "a", 20, ["id"], seed=9).collect()
    ids = {r["id"] for r in got}
    assert len(got) == 20 and 7 in ids
    assert all(sizes[i] > 0 for i in ids)


def test_allocation_example(spark):
    counts = spark.createDataFrame([(1, 5), (2, 3), (3, 2)], "h int, n_units long")
    got = {r["h"]: r["allocation"] for r in sampling.allocate_proportional(counts, "h", "n_units", 7).collect()}
    assert got == {1: 4, 2: 2, 3: 1}


def test_systematic_example(spark):
    df = row_index(spark.createDataFrame([(i,) for i in range(1, 8)], "id long"), ["id"])
    got = sampling.sample_systematic(df, 7, 3, seed=0, start=3).orderBy("position").collect()
    assert [r["position"] for r in got] == [3, 6]


def test_stratified_sizes_and_partition_invariance(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, h string")
    counts = df.groupBy("h").agg(F.count(F.lit(1)).alias("n_units"))
    alloc = sampling.allocate_proportional(counts, "h", "n_units", 200)
    a = sampling.sample_stratified(df, "h", alloc, ["id"], seed=4)
    b = sampling.sample_stratified(df.repartition(9, "id"), "h", alloc, ["id"], seed=4)
    got = {r["h"]: r["c"] for r in a.groupBy("h").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {r["h"]: r["allocation"] for r in alloc.collect() if r["allocation"] > 0}
    assert sorted(r["id"] for r in a.collect()) == sorted(r["id"] for r in b.collect())


def test_small_strata_fall_back_to_all_rows(spark):
    df = spark.createDataFrame([(i, "a") for i in range(5)], "id long, h string")
    alloc = spark.createDataFrame([("a", 5, 5)], "h string, n_units long, allocation long")
    assert sampling.sample_stratified(df, "h", alloc, ["id"], seed=1).count() == 5


def test_exact_split_sizes_and_independence(spark):
    df = spark.createDataFrame([(i,) for i in range(1001)], "id long")
    s1 = sampling.exact_split(df, ["id"], [("train", 500), ("test", 501)], seed=1)
    s2 = sampling.exact_split(df.repartition(5), ["id"], [("train", 500), ("test", 501)], seed=1)
    s3 = sampling.exact_split(df, ["id"], [("train", 500), ("test", 501)], seed=2)
    c = {r["split"]: r["count"] for r in s1.groupBy("split").count().collect()}
    assert c == {"train": 500, "test": 501}
    a = {r["id"]: r["split"] for r in s1.collect()}
    assert a == {r["id"]: r["split"] for r in s2.collect()}
    assert a != {r["id"]: r["split"] for r in s3.collect()}


def test_srswr_multiplicities_sum_to_n(spark):
    df = row_index(spark.createDataFrame([(i,) for i in range(50)], "id long"), ["id"])
    got = sampling.sample_with_replacement(df, 50, 20, seed=3).collect()
    assert sum(r["multiplicity"] for r in got) == 20


def test_bootstrap_means_bounds_and_repeatability(spark):
    vals = [(f"c{i}", float(v)) for i, v in enumerate([3, 9, 1, 7, 4, 12, 5])]
    df = spark.createDataFrame(vals, "k string, x double")
    a = sampling.bootstrap_means(df, "x", ["k"], [2, 5], 50, seed=3)
    rows = a.collect()
    assert len(rows) == 100 and all(1.0 <= r["mean"] <= 12.0 for r in rows)
    b = sampling.bootstrap_means(df.repartition(3), "x", ["k"], [2, 5], 50, seed=3).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b))


def test_copies_get_their_own_numbers(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id long, v string")
    got = sorted((r["id"], r["copy"]) for r in sampling.index_copies(df).collect())
    assert got == [(1, 1), (1, 2), (2, 1)]


def test_sampling_distribution_over_names_with_many_partitions(spark):
    values = spark.createDataFrame([(f"Country {i * 37 % 180:03d}", float(i)) for i in range(180)], "name string, v double")
    usual = spark.conf.get("spark.sql.shuffle.partitions")

    def found():
        means = sampling.bootstrap_means(values, "v", ["name"], (10, 20), 50, seed=3)
        return [tuple(r) for r in sampling.sampling_distribution(means).orderBy("sample_size").select("sample_size", "replicates", F.round("mean_of_means", 9), F.round("sd_of_means", 9)).collect()]

    few = found()
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert found() == few and [r[:2] for r in few] == [(10, 50), (20, 50)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_exact_split_neither_sorts_nor_shuffles_rows_and_takes_repeated_keys(spark):
    unique, repeated = spark.range(1001), spark.range(40).selectExpr("id % 2 AS id")
    split = sampling.exact_split(unique, ["id"], [("a", 0), ("b", 333), ("c", 668)], seed=4)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange" not in plan
    ranked = unique.orderBy(sampling.keyed_uniform(4, "split", "id")).limit(333).collect()
    assert {r["id"] for r in split.where("split = 'b'").collect()} == {r["id"] for r in ranked}
    assert split.where("split = 'c'").count() == 668
    sizes = sampling.exact_split(repeated, ["id"], [("a", 13), ("b", 27)], seed=4).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in sizes} == {"a": 13, "b": 27}
