"""Descriptive statistics as DataFrame aggregations.

Everything here takes optional grouping columns and returns a small
long-form DataFrame.  Exact quantiles are computed from ranks: the values are
first reduced to ``(group, value, count)`` (a map-side combined aggregation,
so a hot group is collapsed before the shuffle), cumulative counts come from
:func:`statforge.operators.ordering.running_total`, and each quantile picks
the values at its ranks.  No group's values are ever gathered into one array.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statforge.operators.joins import join_per_group, join_per_key
from statforge.operators.ordering import running_total

QUARTILES = (0.25, 0.5, 0.75)


ALL = "_sf_all"


def _grouped(df: DataFrame, by: Sequence[str]):
    """Grouping columns, with a constant group standing in when there are none."""
    by = list(by)
    if by:
        return df, by, False
    return df.withColumn(ALL, F.lit(0)), [ALL], True


def _ungroup(df: DataFrame, added: bool) -> DataFrame:
    return df.drop(ALL) if added else df


# ---------------------------------------------------------------- reshaping


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    name: str = "measure",
    value: str = "value",
    drop_nulls: bool = False,
) -> DataFrame:
    """One row per (ids, measure), the measure name in ``name``."""
    out = df.select(
        *ids, *[F.col(m).cast("double").alias(m) for m in measures]
    ).unpivot(list(ids), list(measures), name, value)
    if drop_nulls:
        out = out.where(F.col(value).isNotNull())
    return out


# ----------------------------------------------------------------- moments


def column_means(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count of non-null values and mean of each column, one row per column."""
    long = to_long(df, list(by), cols, drop_nulls=False)
    return long.groupBy(*by, "measure").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean")
    )


def group_mean(
    df: DataFrame, by: Sequence[str], cols: Sequence[str], skip_nulls: bool = True
) -> DataFrame:
    """Mean per group; with ``skip_nulls=False`` one missing value voids the group."""
    long = to_long(df, list(by), cols)
    agg = long.groupBy(*by, "measure").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count("value")).alias("n_missing"),
        F.avg("value").alias("mean_skip"),
    )
    agg = agg.withColumn(
        "mean_strict", F.when(F.col("n_missing") == 0, F.col("mean_skip"))
    )
    if not skip_nulls:
        return agg.where(F.col("mean_strict").isNotNull())
    return agg


def mean_sd(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """n, mean and sample standard deviation per column, skipping nulls."""
    long = to_long(df, list(by), cols, drop_nulls=False)
    return long.groupBy(*by, "measure").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("sd"),
    )


def skew_direction(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Population skewness m3 / m2^1.5 and its sign per column."""
    long = to_long(df, list(by), cols, drop_nulls=False)
    agg = long.groupBy(*by, "measure").agg(
        F.count("value").alias("n"),
        F.var_pop("value").alias("_m2"),
        F.skewness("value").alias("_sk"),
    )
    sk = F.when((F.col("n") >= 3) & (F.col("_m2") > 0), F.col("_sk"))
    return agg.select(
        *by,
        "measure",
        "n",
        sk.alias("skewness"),
        F.when(sk > 0, "right").when(sk < 0, "left").otherwise("none").alias("direction"),
    )


def pearson(x, y) -> Column:
    """Sample Pearson correlation over rows where both are non-null.

    NULL when fewer than two complete pairs or either variance is 0; clamped
    to [-1, 1] against rounding.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    xx = F.when(yc.isNotNull(), xc.cast("double"))
    yy = F.when(xc.isNotNull(), yc.cast("double"))
    r = F.try_divide(F.covar_samp(xx, yy), F.stddev_samp(xx) * F.stddev_samp(yy))
    return F.when(
        (F.count(xx) >= 2) & (F.var_samp(xx) > 0) & (F.var_samp(yy) > 0),
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)),
    )


def complete_pairs(x, y) -> Column:
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return F.count(F.when(xc.isNotNull() & yc.isNotNull(), F.lit(1)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every pair (a, b), a before b in ``cols``, with n and r, in one pass."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += [complete_pairs(a, b).alias(f"n{i}"), pearson(a, b).alias(f"r{i}")]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a).alias("measure_a"),
                    F.lit(b).alias("measure_b"),
                    F.col(f"n{i}").alias("n"),
                    F.col(f"r{i}").alias("r"),
                )
                for i, (a, b) in enumerate(pairs)
            ]
        )
    )
    return wide.select(stacked.alias("p")).select("p.*")


def frequency_table(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count and share of each non-null level."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def scatter_grid(df: DataFrame, x: str, y: str, wx: float, wy: float,
                 names=("x_low", "y_low")) -> DataFrame:
    """Counts per 2-D cell [low, low + width) of two measures."""
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(
            (F.lit(float(wx)) * F.floor(F.col(x) / F.lit(float(wx)))).cast("double").alias(names[0]),
            (F.lit(float(wy)) * F.floor(F.col(y) / F.lit(float(wy)))).cast("double").alias(names[1]),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )


# --------------------------------------------------------------- quantiles


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """(group, value, count, cumulative count) over the non-null values."""
    red = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return running_total(red, ["_v"], ["_c"], partition_by=list(by), out=["_cum"])


def _rank_plan(n: Column, p: float, method: str):
    """Ranks (r1, r2) and weight f with quantile = x(r1) + f (x(r2) - x(r1))."""
    nd = n.cast("double")
    if method == "linear":
        h = F.lit(1.0) + (nd - 1.0) * F.lit(p)
    elif method == "hazen":
        h = F.least(nd, F.greatest(F.lit(1.0), nd * F.lit(p) + F.lit(0.5)))
    elif method == "hinges":
        if p == 0.5:
            h = (nd + 1.0) / 2.0
        else:
            depth = F.floor((nd + 3.0) / 2.0) / 2.0
            h = depth if p < 0.5 else nd + 1.0 - depth
        r1 = F.floor(h).cast("long")
        r2 = F.ceil(h).cast("long")
        return r1, r2, F.when(r1 == r2, F.lit(0.0)).otherwise(F.lit(0.5))
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    r1 = F.floor(h).cast("long")
    r2 = F.least(r1 + 1, n.cast("long"))
    return r1, r2, h - r1.cast("double")


def quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    probs: Sequence[float] = QUARTILES,
    method: str = "linear",
    names: Sequence[str] | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Exact quantiles per group under one of three rules.

    ``linear``: position 1 + (n - 1) p (Spark's ``percentile``).  ``hazen``:
    position n p + 0.5 clamped to [1, n].  ``hinges``: Tukey's hinges, the
    median of each half including the middle value.  Returns ``n`` and one
    column per probability.
    """
    df, by, added = _grouped(df, by)
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    if counts is not None and added:
        counts = counts.withColumn(ALL, F.lit(0))
    vc = counts if counts is not None else value_counts(df, value, by)
    sizes = vc.groupBy(*by).agg(F.sum("_c").alias("n"))
    plan = sizes
    for i, p in enumerate(probs):
        r1, r2, f = _rank_plan(F.col("n"), p, method)
        plan = plan.withColumn(f"_r1_{i}", r1).withColumn(f"_r2_{i}", r2).withColumn(f"_f_{i}", f)
    joined = join_per_key(vc, plan, by)
    aggs = [F.first("n").alias("n")]
    for i in range(len(probs)):
        aggs += [
            F.min(F.when(F.col("_cum") >= F.col(f"_r1_{i}"), F.col("_v"))).alias(f"_x1_{i}"),
            F.min(F.when(F.col("_cum") >= F.col(f"_r2_{i}"), F.col("_v"))).alias(f"_x2_{i}"),
            F.first(f"_f_{i}").alias(f"_f_{i}"),
        ]
    got = joined.groupBy(*by).agg(*aggs)
    out = got.select(
        *by,
        "n",
        *[
            (F.col(f"_x1_{i}") + F.col(f"_f_{i}") * (F.col(f"_x2_{i}") - F.col(f"_x1_{i}"))).alias(nm)
            for i, nm in enumerate(names)
        ],
    )
    return _ungroup(out, added)


def box_stats(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    method: str = "linear",
    coef: float = 1.5,
) -> DataFrame:
    """Box-plot numbers per group: quartiles, whiskers and outlier count.

    The low whisker is the smallest value at or above q1 - coef * IQR, the high
    whisker the largest at or below q3 + coef * IQR; values beyond them are
    outliers.
    """
    df, by, added = _grouped(df, by)
    vc = value_counts(df, value, by)
    q = quantiles(df, value, by, QUARTILES, method, ["q1", "median", "q3"], counts=vc)
    fences = q.withColumn("_iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lo", F.col("q1") - F.lit(coef) * F.col("_iqr")
    ).withColumn("_hi", F.col("q3") + F.lit(coef) * F.col("_iqr"))
    joined = join_per_key(vc, fences.select(*by, "_lo", "_hi"), by)
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("low_whisker"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("high_whisker"),
        F.coalesce(
            F.sum(F.when((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")), F.col("_c"))),
            F.lit(0),
        ).cast("long").alias("n_outliers"),
    )
    out = q.join(whiskers, on=by, how="inner")
    out = out.select(*by, "n", "q1", "median", "q3", "low_whisker", "high_whisker", "n_outliers")
    return _ungroup(out, added)


def box_outliers(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    method: str = "linear",
    coef: float = 1.5,
    stats: DataFrame | None = None,
) -> DataFrame:
    """The rows beyond their group's whiskers, with ``side`` 'low' or 'high'."""
    st = stats if stats is not None else box_stats(df, value, by, method, coef)
    df, by, added = _grouped(df, by)
    if added:
        st = st.withColumn(ALL, F.lit(0))
    w = st.select(*by, "low_whisker", "high_whisker")
    base = df.where(F.col(value).isNotNull())
    joined = join_per_group(base, w, by)
    side = F.when(F.col(value) < F.col("low_whisker"), "low").when(
        F.col(value) > F.col("high_whisker"), "high"
    )
    out = joined.withColumn("side", side).where(F.col("side").isNotNull()).drop(
        "low_whisker", "high_whisker"
    )
    return _ungroup(out, added)


# ------------------------------------------------------------- densities


def histogram_density(
    df: DataFrame,
    value: str,
    width: float,
    by: Sequence[str] = (),
    limits: tuple[float, float] | None = None,
) -> DataFrame:
    """Density histogram with right-closed bins centred on multiples of ``width``.

    Nulls, and values outside ``limits`` when given, are dropped before the
    densities are computed, so densities times width sum to 1 per group.
    """
    df, by, added = _grouped(df, by)
    kept = df.where(F.col(value).isNotNull())
    if limits is not None:
        kept = kept.where(F.col(value).between(limits[0], limits[1]))
    w = float(width)
    center = (F.lit(w) * F.ceil(F.col(value) / F.lit(w) - F.lit(0.5))).cast("double")
    bins = kept.groupBy(*by, center.alias("bin_center")).agg(F.count(F.lit(1)).alias("n"))
    totals = kept.groupBy(*by).agg(F.count(F.lit(1)).alias("_m"))
    joined = bins.join(totals, on=by, how="inner")
    out = joined.select(
        *by, "bin_center", "n", (F.col("n") / (F.col("_m") * F.lit(w))).alias("density")
    )
    return _ungroup(out, added)


def kernel_density(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    points: int = 512,
) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, rule-of-thumb bandwidth.

    bw = 0.9 * min(sd, IQR / 1.34) * n^(-1/5), falling back to sd and then 1
    when the minimum is 0.  The grid spans the smallest to the largest value.
    Identical values are combined first, which is exact; each distinct value
    then adds its weighted kernel to every grid point, and the sums are
    combined map-side, so only ``groups x points`` partial sums are shuffled.
    """
    df, by, added = _grouped(df, by)
    kept = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias(value))
    vc = value_counts(kept, value, by)
    q = quantiles(kept, value, by, (0.25, 0.75), "linear", ["_q1", "_q3"], counts=vc)
    mom = kept.groupBy(*by).agg(
        F.stddev_samp(value).alias("_sd"), F.min(value).alias("_lo"), F.max(value).alias("_hi")
    )
    params = q.join(mom, on=by, how="inner")
    params = params.where(F.col("n") >= 2)
    iqr = (F.col("_q3") - F.col("_q1")) / F.lit(1.34)
    lo = F.least(F.col("_sd"), iqr)
    base = F.when(lo > 0, lo).when(F.col("_sd") > 0, F.col("_sd")).otherwise(F.lit(1.0))
    params = params.withColumn(
        "_bw", F.lit(0.9) * base * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1)))
    p = params.select(*by, "n", "_bw", "_lo", "_step")
    joined = join_per_key(vc, p, by)
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    contrib = joined.select(
        *by,
        "n",
        "_bw",
        "_lo",
        "_step",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(points - 1)),
                lambda i: F.col("_c")
                * F.exp(
                    F.lit(-0.5)
                    * F.pow((F.col("_lo") + i * F.col("_step") - F.col("_v")) / F.col("_bw"), 2)
                ),
            )
        ).alias("_i", "_k"),
    )
    dens = contrib.groupBy(*by, "_i").agg(
        F.sum("_k").alias("_s"),
        F.first("n").alias("n"),
        F.first("_bw").alias("_bw"),
        F.first("_lo").alias("_lo"),
        F.first("_step").alias("_step"),
    )
    out = dens.select(
        *by,
        (F.col("_i") + 1).cast("int").alias("point"),
        (F.col("_lo") + F.col("_i") * F.col("_step")).alias("x"),
        (F.col("_s") * F.lit(inv_sqrt_2pi) / (F.col("n") * F.col("_bw"))).alias("density"),
    )
    return _ungroup(out, added)
