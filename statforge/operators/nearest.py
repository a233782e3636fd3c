"""Nearest-value joins and one-dimensional nearest-neighbour lookups.

Spark has no as-of join.  Here both sides are first reduced to distinct
values (a hot value collapses to one row before any shuffle), then unioned,
cut into value ranges at approximate quantiles and scanned with a window
inside each (group, range).  A range with no right-side value carries in the
last value of the ranges before it, taken from a table with one row per
(group, range).  The answers, one per distinct left value, are joined back
to the left rows.  Nothing is broadcast whose size is not fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statforge.operators.joins import join_per_key
from statforge.operators.ordering import bucket_of, default_buckets, range_boundaries, row_index
from statforge.session import checkpoint_dir


def asof_lookup(
    keys: DataFrame,
    right: DataFrame,
    value: str,
    payload: Sequence[str],
    by: Sequence[str] = (),
    direction: str = "backward",
    out: str = "match",
    n_buckets: int | None = None,
) -> DataFrame:
    """For each row of ``keys`` (by, value), the right row with the nearest
    value at or below it (``backward``) or at or above it (``forward``).

    ``right`` holds (by, value, payload...) with one row per (by, value).
    Adds ``out``, a struct of the right row's value and payload, or NULL.
    """
    by = list(by)
    fwd = direction == "forward"
    fields = [value, *payload]
    left = keys.select(*by, F.col(value).cast("double").alias("_sf_v"), F.lit(1).alias("_sf_side"),
                       F.lit(None).cast(right.select(F.struct(*fields)).schema[0].dataType).alias("_sf_p"))
    rt = right.select(*by, F.col(value).cast("double").alias("_sf_v"), F.lit(0).alias("_sf_side"),
                      F.struct(*[F.col(c) for c in fields]).alias("_sf_p"))
    both = left.unionByName(rt)
    nb = n_buckets if n_buckets is not None else default_buckets(both)
    if nb <= 1:
        both = both.withColumn("_sf_b", F.lit(0))
    else:
        bounds = range_boundaries(both, "_sf_v", nb)
        both = both.withColumn("_sf_b", bucket_of(F.col("_sf_v"), bounds))
    v_order = F.col("_sf_v").desc() if fwd else F.col("_sf_v").asc()
    w = (
        Window.partitionBy(*by, "_sf_b")
        .orderBy(v_order, F.col("_sf_side").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = both.withColumn("_sf_local", F.last("_sf_p", ignorenulls=True).over(w))
    pick = F.min_by if fwd else F.max_by
    edges = (
        both.where(F.col("_sf_side") == 0)
        .groupBy(*by, "_sf_b")
        .agg(pick("_sf_p", "_sf_v").alias("_sf_edge"))
    )
    b_order = F.col("_sf_b").desc() if fwd else F.col("_sf_b").asc()
    # every (group, range) that holds a left row needs its carry-in, including
    # ranges with no right row: take the nearest earlier range that has one
    lefts = scanned.where(F.col("_sf_side") == 1)
    ranges = lefts.select(*by, "_sf_b").distinct()
    all_ranges = ranges.unionByName(edges.select(*by, "_sf_b")).distinct()
    marks = all_ranges.join(edges, [*by, "_sf_b"], "left")
    w_all = Window.partitionBy(*by).orderBy(b_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = marks.select(*by, "_sf_b", F.last("_sf_edge", ignorenulls=True).over(w_all).alias("_sf_carry"))
    res = lefts.join(carry, [*by, "_sf_b"], "left").select(
        *by, F.col("_sf_v").alias(value), F.coalesce("_sf_local", "_sf_carry").alias(out)
    )
    return res


def neighbours(
    keys: DataFrame,
    right: DataFrame,
    value: str,
    payload: Sequence[str],
    by: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """For each (by, value) of ``keys``: the right row with the largest value at or
    below it (``lo``) and the one with the smallest value strictly above it (``hi``).

    Two running frames over the same (group, range) partitions, one in ascending
    and one in descending order, give both in time proportional to the rows.
    ``right`` has one row per (by, value).
    """
    by = list(by)
    fields = [value, *payload]
    ptype = right.select(F.struct(*fields)).schema[0].dataType
    left = keys.select(*by, F.col(value).cast("double").alias("_sf_v"), F.lit(1).alias("_sf_side"),
                       F.lit(None).cast(ptype).alias("_sf_p"))
    rt = right.select(*by, F.col(value).cast("double").alias("_sf_v"), F.lit(0).alias("_sf_side"),
                      F.struct(*[F.col(c) for c in fields]).alias("_sf_p"))
    both = left.unionByName(rt)
    nb = n_buckets if n_buckets is not None else default_buckets(both)
    if nb <= 1:
        both = both.withColumn("_sf_b", F.lit(0))
    else:
        bounds = range_boundaries(both, "_sf_v", nb)
        both = both.withColumn("_sf_b", bucket_of(F.col("_sf_v"), bounds))
    w = Window.partitionBy(*by, "_sf_b").orderBy(F.col("_sf_v").asc(), F.col("_sf_side").asc())
    down = Window.partitionBy(*by, "_sf_b").orderBy(F.col("_sf_v").desc(), F.col("_sf_side").desc())
    scanned = both.select(
        *by, "_sf_b", "_sf_v", "_sf_side",
        F.last("_sf_p", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_sf_lo"),
        F.last("_sf_p", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_sf_hi"),
    )
    lefts = scanned.where(F.col("_sf_side") == 1)
    edges = (
        both.where(F.col("_sf_side") == 0)
        .groupBy(*by, "_sf_b")
        .agg(F.max_by("_sf_p", "_sf_v").alias("_sf_top"), F.min_by("_sf_p", "_sf_v").alias("_sf_bottom"))
    )
    # every (group, range) holding a left row takes the nearest right rows of the
    # ranges before and after it, across empty ranges too
    marks = lefts.select(*by, "_sf_b").distinct().unionByName(edges.select(*by, "_sf_b")).distinct()
    marks = marks.join(edges, [*by, "_sf_b"], "left")
    wb = Window.partitionBy(*by).orderBy("_sf_b")
    wb_down = Window.partitionBy(*by).orderBy(F.desc("_sf_b"))
    carry = marks.select(
        *by, "_sf_b",
        F.last("_sf_top", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_sf_clo"),
        F.last("_sf_bottom", ignorenulls=True).over(wb_down.rowsBetween(Window.unboundedPreceding, -1)).alias("_sf_chi"),
    )
    out = lefts.join(carry, [*by, "_sf_b"], "left")
    return out.select(
        *by,
        F.col("_sf_v").alias(value),
        F.coalesce("_sf_lo", "_sf_clo").alias("lo"),
        F.coalesce("_sf_hi", "_sf_chi").alias("hi"),
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    left_value: str,
    right_value: str,
    right_key: str,
    by: Sequence[str] = (),
    tie: str = "key",
    prefix: str = "match_",
) -> DataFrame:
    """Join each left row to the right row with the nearest value.

    Ties in distance go to the smaller ``right_key`` (``tie='key'``) or to the
    lower value (``tie='lower'``).  Adds ``{prefix}{right_key}`` and
    ``{prefix}value``; both NULL when the group has no right rows.
    """
    by = list(by)
    red = right.where(F.col(right_value).isNotNull()).groupBy(*by, F.col(right_value).cast("double").alias("_sf_rv")).agg(
        F.min(right_key).alias("_sf_rk")
    )
    keys = left.where(F.col(left_value).isNotNull()).select(*by, F.col(left_value).cast("double").alias("_sf_rv")).distinct()
    both = neighbours(keys, red, "_sf_rv", ["_sf_rk"], by)
    v = F.col("_sf_rv")
    dlo = v - F.col("lo._sf_rv")
    dhi = F.col("hi._sf_rv") - v
    if tie == "lower":
        take_lo = F.col("hi").isNull() | (F.col("lo").isNotNull() & (dlo <= dhi))
    else:
        take_lo = F.col("hi").isNull() | (
            F.col("lo").isNotNull() & ((dlo < dhi) | ((dlo == dhi) & (F.col("lo._sf_rk") <= F.col("hi._sf_rk"))))
        )
    best = F.when(take_lo, F.col("lo")).otherwise(F.col("hi"))
    answers = both.select(
        *by,
        F.col("_sf_rv").alias("_sf_lv"),
        best["_sf_rk"].alias(prefix + right_key),
        best["_sf_rv"].alias(prefix + "value"),
    )
    cond = [F.col(left_value).cast("double") == F.col("_sf_lv")] + [left[b] == answers[b] for b in by]
    joined = join_per_key(left, answers, cond, "left")
    for b in by:
        joined = joined.drop(answers[b])
    return joined.drop("_sf_lv")


def knn_mean_by_value(
    train: DataFrame,
    queries: DataFrame,
    value: str,
    target: str,
    key: str,
    max_k: int,
) -> DataFrame:
    """Mean target of the k nearest training rows, for k = 1..max_k.

    Neighbours are ranked by |query - training value|, ties by the smaller
    ``key``.  The answer depends only on the query value, so the distinct
    query values are answered once.  With one feature only the ``max_k``
    nearest rows below and above a value can be neighbours: training rows
    are cut to the first ``max_k`` keys per value, numbered in two orders,
    and each query value fetches its 2 * max_k candidates by position with an
    equi-join.  Returns (value, k, prediction).
    """
    trimmed = (
        train.select(F.col(value).cast("double").alias("_sf_x"), F.col(key).alias("_sf_k"), F.col(target).cast("double").alias("_sf_y"))
        .withColumn("_sf_r", F.row_number().over(Window.partitionBy("_sf_x").orderBy("_sf_k")))
        .where(F.col("_sf_r") <= max_k)
        .drop("_sf_r")
    )
    below = row_index(trimmed.withColumn("_sf_nk", -F.col("_sf_k")), ["_sf_x", "_sf_nk"], out="_sf_pa").drop("_sf_nk")
    # the numbered rows feed three branches; a reliable checkpoint computes them once
    checkpoint_dir(train.sparkSession)
    indexed = row_index(below, ["_sf_x", "_sf_k"], out="_sf_pb").checkpoint(eager=True)
    cum = indexed.groupBy("_sf_x").agg(F.max("_sf_pb").alias("_sf_c"))
    qv = queries.select(F.col(value).cast("double").alias("_sf_x")).where(F.col("_sf_x").isNotNull()).distinct()
    found = asof_lookup(qv, cum, "_sf_x", ["_sf_c"], direction="backward", out="_sf_m")
    found = found.select(F.col("_sf_x").alias("_sf_q"), F.coalesce(F.col("_sf_m._sf_c"), F.lit(0)).alias("_sf_c"))
    lo = found.select("_sf_q", F.explode(F.sequence(F.col("_sf_c") - (max_k - 1), F.col("_sf_c"))).alias("_sf_pa"))
    hi = found.select("_sf_q", F.explode(F.sequence(F.col("_sf_c") + 1, F.col("_sf_c") + max_k)).alias("_sf_pb"))
    cand_lo = lo.join(indexed.select("_sf_pa", "_sf_x", "_sf_k", "_sf_y"), "_sf_pa", "inner").drop("_sf_pa")
    cand_hi = hi.join(indexed.select("_sf_pb", "_sf_x", "_sf_k", "_sf_y"), "_sf_pb", "inner").drop("_sf_pb")
    cand = cand_lo.unionByName(cand_hi).dropDuplicates(["_sf_q", "_sf_k"])
    ranked = cand.withColumn("_sf_d", F.abs(F.col("_sf_q") - F.col("_sf_x"))).withColumn(
        "k", F.row_number().over(Window.partitionBy("_sf_q").orderBy("_sf_d", "_sf_k"))
    ).where(F.col("k") <= max_k)
    run = Window.partitionBy("_sf_q").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preds = ranked.withColumn("_sf_mean", F.avg("_sf_y").over(run))
    # a query with fewer than max_k candidates keeps the mean of all it has
    last = preds.groupBy("_sf_q").agg(F.max("k").alias("_sf_kmax"))
    full = preds.select("_sf_q", F.col("k").cast("int").alias("k"), "_sf_mean")
    top = full.join(last, "_sf_q").where(F.col("k") == F.col("_sf_kmax")).select("_sf_q", "_sf_mean", "_sf_kmax")
    extra = top.select(
        "_sf_q",
        "_sf_mean",
        F.explode(
            F.when(F.col("_sf_kmax") < max_k, F.sequence(F.col("_sf_kmax") + 1, F.lit(max_k)))
        ).alias("k"),
    )
    allk = full.unionByName(extra.select("_sf_q", F.col("k").cast("int"), "_sf_mean"))
    return allk.select(F.col("_sf_q").alias(value), "k", F.col("_sf_mean").alias("prediction"))
