"""Global positions and running sums without a single-partition window."""

import numpy as np
from pyspark.sql import functions as F

from statforge.operators.ordering import distinct_in_order, ordered_range, row_index, running_total


def test_row_index_matches_sort_with_range_cuts(spark):
    rng = np.random.default_rng(0)
    vals = rng.integers(0, 50, 500)
    df = spark.createDataFrame([(int(i), int(v)) for i, v in enumerate(vals)], "id long, v long").repartition(6)
    got = row_index(df, ["v", "id"], n_buckets=8).collect()
    order = sorted(range(len(vals)), key=lambda i: (vals[i], i))
    want = {i: p + 1 for p, i in enumerate(order)}
    assert {r["id"]: r["position"] for r in got} == want


def test_running_total_per_group_and_descending(spark):
    rows = [("a", 1, 2.0), ("a", 2, 3.0), ("a", 3, 5.0), ("b", 1, 1.0), ("b", 2, 1.0)]
    df = spark.createDataFrame(rows, "g string, t long, w double")
    got = {(r["g"], r["t"]): r["cum_w"] for r in running_total(df, ["t"], ["w"], partition_by=["g"], n_buckets=3).collect()}
    assert got == {("a", 1): 2.0, ("a", 2): 5.0, ("a", 3): 10.0, ("b", 1): 1.0, ("b", 2): 2.0}
    desc = {r["t"]: r["cum_w"] for r in running_total(df.where("g = 'a'"), ["t"], ["w"], descending=True, n_buckets=2).collect()}
    assert desc == {3: 5.0, 2: 8.0, 1: 10.0}


def test_text_order_uses_code_points(spark):
    names = ["b", "ab", "Zeta", "Ärö", "a", "aa", "Émile", ""]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = sorted((r["position"], r["name"]) for r in row_index(df, ["name"], n_buckets=3).collect())
    want = sorted(names, key=lambda s: s.encode("utf-8"))
    assert [n for _, n in got] == want


def test_first_appearance(spark):
    df = spark.createDataFrame([(1, "draw"), (2, "one"), (3, "draw"), (4, "zero"), (5, "one")], "line_no long, result string")
    got = {r["result"]: (r["first_line_no"], r["n"], r["appearance_rank"]) for r in distinct_in_order(df, "result", "line_no").collect()}
    assert got == {"draw": (1, 2, 1), "one": (2, 2, 2), "zero": (4, 1, 3)}


def test_positions_with_not_a_number_in_both_directions(spark):
    values = [3.0, float("nan"), -1.0, 7.5, 0.0, 12.0, -4.0, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    up = running_total(df, ["v"], n_buckets=4).orderBy("position").collect()
    down = running_total(df, ["v"], n_buckets=4, descending=True).orderBy("position").collect()
    assert [str(r["v"]) for r in up] == ["-4.0", "-1.0", "0.0", "3.0", "5.0", "7.5", "12.0", "nan"]
    assert [str(r["v"]) for r in down] == [str(r["v"]) for r in reversed(up)]


def test_frequent_first_values_are_cut_by_the_next_columns(spark):
    draw = np.random.default_rng(6)
    rows = [(None if i % 97 == 0 else 7 if i % 10 else i % 23, "many" if i % 3 else f"prefix-{i % 50}", float(draw.integers(0, 2000)), i) for i in range(6000)]
    df = spark.createDataFrame(rows, "a int, b string, c double, id long").repartition(5)
    for descending in (False, True):
        sizes = [r["count"] for r in df.groupBy(ordered_range(df, ["a", "b", "c", "id"], 12, descending).alias("r")).count().collect()]
        assert len(sizes) >= 12 and max(sizes) <= 2 * 6000 / 12
        found = running_total(df, ["a", "b", "c", "id"], n_buckets=12, descending=descending).orderBy("position").select("position", "id").collect()
        orders = [F.col(x).desc() if descending else F.col(x).asc() for x in ("a", "b", "c", "id")]
        assert [r["position"] for r in found] == [*range(1, 6001)] and [r["id"] for r in found] == [r["id"] for r in df.orderBy(*orders).collect()]


def test_ranges_of_texts_and_frequent_values_stay_small_expressions(spark):
    rows = [(i % 5, f"{'same start of a name ' * (i % 2)}{i * 7919 % 3000:04d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "level int, name string").repartition(4)
    ranges = df.select("level", "name", ordered_range(df, ["level", "name"], 200).alias("r"))
    plan = ranges._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 200_000
    found = [r["r"] for r in ranges.orderBy("level", "name").collect()]
    assert found == sorted(found) and len(set(found)) > 150


def test_positions_by_level_value_and_name_with_many_partitions(spark):
    rows = [(i % 4, float(i % 7), f"Country {i * 37 % 180:03d}") for i in range(180)]
    df = spark.createDataFrame(rows, "level int, v double, name string")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        found = row_index(df, ["level", "v", "name"]).orderBy("position").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert [tuple(r) for r in found] == [(*row, i + 1) for i, row in enumerate(sorted(rows))]
