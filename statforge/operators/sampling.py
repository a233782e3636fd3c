"""Sampling and resampling with exact sizes, reproducible from a seed.

Every random choice is a keyed uniform number (see
:mod:`statforge.functions.keyed`), so a sample depends only on the seed and
the rows' keys, never on partitioning, row order or task retries.  "Exactly n
of N, every subset equally likely" is "the n rows with the smallest keyed
uniforms".  For per-stratum sizes this is computed without sorting a hot
stratum in one task: a per-stratum threshold keeps only a little more than the
wanted number of candidates (a check falls back to the whole stratum if a
threshold ever keeps too few), and only those candidates are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statforge.functions.keyed import keyed_uniform, scalar_uniform
from statforge.operators.joins import join_per_key
from statforge.operators.ordering import row_index, running_total

# Ranges of the uniform numbers in which a split counts its rows.
SPLIT_CELLS = 16_384


def index_copies(df: DataFrame, out: str = "copy") -> DataFrame:
    """Give each exact repeat of a row its own number 1, 2, ... in ``out``.

    Copies are collapsed to one row with a count first (combined map-side, so
    a heavily repeated row costs nothing extra) and then expanded again.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_sf_n"))
    return counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_sf_n").cast("int"))).alias(out))


def sample_exact(df: DataFrame, n: int, key: Sequence[str], seed: int, salt: str = "sample") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, all subsets equally likely.

    ``key`` must identify rows; use :func:`index_copies` first for repeats.
    Spark runs ``orderBy().limit()`` as a per-partition top-n and a merge.
    """
    u = keyed_uniform(seed, salt, *key)
    return df.withColumn("_sf_u", u).orderBy("_sf_u", *key).limit(n).drop("_sf_u")


def sample_with_replacement(
    indexed: DataFrame, n_units: int, n: int, seed: int, position: str = "position", salt: str = "srswr"
) -> DataFrame:
    """n independent uniform draws of units numbered 1..N, as a multiplicity per unit."""
    spark = indexed.sparkSession
    draws = spark.range(1, n + 1).select(
        (F.floor(keyed_uniform(seed, salt, F.col("id")) * F.lit(n_units)) + 1).cast("long").alias(position)
    )
    counts = draws.groupBy(position).agg(F.count(F.lit(1)).cast("int").alias("multiplicity"))
    return indexed.join(counts, position, "inner")


def systematic_start(n_units: int, n: int, seed: int, salt: str = "systematic") -> tuple[int, int]:
    """Step k = ceil(N / n) and a start drawn uniformly from 1..k."""
    k = max(1, math.ceil(n_units / n))
    start = int(math.floor(scalar_uniform(seed, salt) * k)) + 1
    return k, start


def sample_systematic(
    indexed: DataFrame, n_units: int, n: int, seed: int, position: str = "position", salt: str = "systematic",
    start: int | None = None,
) -> DataFrame:
    """Every k-th unit from a random start in 1..k, positions past N left out.

    ``start`` fixes the start instead of drawing it from the seed.
    """
    k, drawn = systematic_start(n_units, n, seed, salt)
    start = drawn if start is None else start
    last = start + (n - 1) * k
    pos = F.col(position)
    return indexed.where(
        (pos >= start) & (pos <= last) & (F.pmod(pos - F.lit(start), F.lit(k)) == 0)
    )


def capping_threshold(sizes: DataFrame, size: str, n: int) -> dict:
    """Iterative capping of size-proportional probabilities at 1.

    Works on the table of distinct sizes with their counts.  Returns the
    number of capped units' smallest size ``t`` (units with size >= t have
    probability 1), ``m`` = n - capped units and ``s`` = the open units' size
    total, so that an open unit's probability is m * a / s exactly.
    """
    red = sizes.groupBy(F.col(size).cast("long").alias("_a")).agg(F.count(F.lit(1)).alias("_n"))
    neg = red.where(F.col("_a") < 0).limit(1).count()
    if neg:
        raise ValueError(f"negative size in {size!r}")
    red = red.cache()
    try:
        t = None
        while True:
            open_rows = red if t is None else red.where(F.col("_a") < t)
            closed = 0 if t is None else red.where(F.col("_a") >= t).agg(F.sum("_n")).first()[0] or 0
            s = open_rows.agg(F.sum(F.col("_a") * F.col("_n"))).first()[0] or 0
            m = n - int(closed)
            if m <= 0 or s == 0:
                break
            new_t = open_rows.where(F.col("_a") * F.lit(m) >= F.lit(s)).agg(F.min("_a")).first()[0]
            if new_t is None:
                break
            t = int(new_t)
        return {"t": t, "m": int(m), "s": int(s)}
    finally:
        red.unpersist()


def inclusion_probabilities(df: DataFrame, size: str, n: int, out: str = "inclusion_prob") -> DataFrame:
    """Probabilities n * a / sum(a), capped at 1 with the excess shared out again."""
    p = capping_threshold(df, size, n)
    a = F.col(size).cast("long")
    closed = F.lit(False) if p["t"] is None else a >= F.lit(p["t"])
    open_p = F.lit(0.0) if (p["s"] == 0 or p["m"] <= 0) else F.lit(float(p["m"])) * a.cast("double") / F.lit(float(p["s"]))
    return df.withColumn(out, F.when(closed, F.lit(1.0)).otherwise(open_p))


def sample_pps_systematic(
    df: DataFrame, size: str, n: int, order_by: Sequence[str], seed: int, salt: str = "pps_systematic",
    out: str = "inclusion_prob", u: float | None = None,
) -> DataFrame:
    """Systematic sampling with unequal probabilities.

    Unit i is chosen when floor(c_i - u) > floor(c_(i-1) - u), c being the
    running sum of the capped probabilities in ``order_by`` order and u one
    uniform number.  The running sums are kept as exact integers,
    c_i = (closed_i * s + m * open_size_i) / s, so no rounding can change the
    sample.  ``u`` fixes the uniform number instead of drawing it from the seed.
    """
    p = capping_threshold(df, size, n)
    s, m, t = p["s"], p["m"], p["t"]
    a = F.col(size).cast("long")
    closed = F.lit(False) if t is None else a >= F.lit(t)
    work = df.withColumn("_sf_closed", F.when(closed, F.lit(1)).otherwise(F.lit(0)).cast("long")).withColumn(
        "_sf_open_a", F.when(closed, F.lit(0)).otherwise(a).cast("long")
    )
    work = running_total(work, list(order_by), ["_sf_closed", "_sf_open_a"], out=["_sf_cc", "_sf_ca"])
    u = scalar_uniform(seed, salt) if u is None else u
    if s == 0 or m <= 0:
        sd = 1
        num = F.col("_sf_cc") * F.lit(sd)
        step = F.col("_sf_closed") * F.lit(sd)
        mm = 0
    else:
        sd = s
        mm = m
        num = F.col("_sf_cc") * F.lit(s) + F.lit(m) * F.col("_sf_ca")
        step = F.when(F.col("_sf_closed") == 1, F.lit(s)).otherwise(F.lit(m) * F.col("_sf_open_a"))
    cur = F.floor((num.cast("double") - F.lit(u * sd)) / F.lit(float(sd)))
    prev = F.floor(((num - step).cast("double") - F.lit(u * sd)) / F.lit(float(sd)))
    prob = F.when(F.col("_sf_closed") == 1, F.lit(1.0)).otherwise(
        F.lit(float(mm)) * F.col("_sf_open_a").cast("double") / F.lit(float(sd))
    )
    chosen = work.where(cur > prev).withColumn(out, prob)
    return chosen.drop("_sf_closed", "_sf_open_a", "_sf_cc", "_sf_ca")


def allocate_proportional(strata_counts: DataFrame, strata: str, count: str, n: int) -> DataFrame:
    """floor(n * N_h / N) per stratum, the rest to the largest remainders.

    Remainders are compared as exact integers (n * N_h mod N); ties go to the
    lower stratum.  ``strata_counts`` has one row per stratum.
    """
    total = strata_counts.agg(F.sum(count)).first()[0] or 0
    if total == 0:
        return strata_counts.withColumn("allocation", F.lit(0).cast("long"))
    n_eff = min(n, int(total))
    nh = F.col(count).cast("long")
    base = F.floor(F.lit(n_eff) * nh / F.lit(total)).cast("long")
    rem = F.pmod(F.lit(n_eff) * nh, F.lit(total))
    work = strata_counts.withColumn("_sf_base", base).withColumn("_sf_rem", rem)
    left = n_eff - (work.agg(F.sum("_sf_base")).first()[0] or 0)
    ranked = row_index(
        work.withColumn("_sf_neg_rem", -F.col("_sf_rem")), ["_sf_neg_rem", strata], out="_sf_rank", n_buckets=1
    )
    extra = F.when(F.col("_sf_rank") <= F.lit(left), F.lit(1)).otherwise(F.lit(0))
    return ranked.withColumn("allocation", (F.col("_sf_base") + extra).cast("long")).drop(
        "_sf_base", "_sf_rem", "_sf_neg_rem", "_sf_rank"
    )


def smallest_per_stratum(
    df: DataFrame, strata: str, allocation: DataFrame, u: str, key: Sequence[str], size: str = "allocation",
    units: str = "n_units",
) -> DataFrame:
    """In each stratum, the ``allocation`` rows with the smallest ``u`` (ties by key).

    ``allocation`` holds (strata, n_units, allocation).  A threshold per stratum,
    (a + 6 sqrt(a) + 20) / N_h, keeps a little more than ``a`` candidates; a
    count checks every stratum got enough, and any that did not is drawn
    from all its rows, so the result is always exact.
    """
    a = F.col(size).cast("double")
    alloc = allocation.select(
        strata, size, F.least(F.lit(1.0), (a + F.lit(6.0) * F.sqrt(a) + F.lit(20.0)) / F.col(units)).alias("_sf_tau")
    ).where(F.col(size) > 0)
    cand = join_per_key(df, alloc, [strata]).where(F.col(u) < F.col("_sf_tau"))
    short = (
        cand.groupBy(strata).agg(F.count(F.lit(1)).alias("_sf_got"))
        .join(alloc, strata, "right")
        .where(F.coalesce(F.col("_sf_got"), F.lit(0)) < F.col(size))
        .select(strata)
    )
    short_rows = short.collect()
    if short_rows:
        redo = [r[0] for r in short_rows]
        cand = cand.where(~F.col(strata).isin(redo)).unionByName(
            join_per_key(df.where(F.col(strata).isin(redo)), alloc, [strata])
        )
    w = Window.partitionBy(strata).orderBy(F.col(u), *[F.col(k) for k in key])
    return cand.withColumn("_sf_r", F.row_number().over(w)).where(F.col("_sf_r") <= F.col(size)).drop(
        "_sf_r", "_sf_tau"
    )


def sample_stratified(
    df: DataFrame, strata: str, allocation: DataFrame, key: Sequence[str], seed: int, salt: str = "stratified",
    out: str = "inclusion_prob",
) -> DataFrame:
    """Exact per-stratum simple random samples without replacement.

    ``allocation`` holds (strata, n_units, allocation); each sampled row gets
    ``inclusion_prob = allocation / n_units``.
    """
    work = df.withColumn("_sf_u", keyed_uniform(seed, salt, *key))
    chosen = smallest_per_stratum(work, strata, allocation, "_sf_u", key)
    probs = allocation.select(strata, (F.col("allocation") / F.col("n_units")).alias(out))
    return join_per_key(chosen.drop("_sf_u", "allocation"), probs, [strata])


def bootstrap_means(
    values: DataFrame, value: str, key: Sequence[str], sizes: Sequence[int], replicates: int, seed: int,
    salt: str = "bootstrap",
) -> DataFrame:
    """Means of resamples drawn with replacement from a column's values.

    The values are numbered 1..m by ``key``; a draw table with one row per
    (size, replicate, draw) picks positions by keyed uniforms and is joined
    to the numbered values, then averaged per replicate.
    """
    kept = values.where(F.col(value).isNotNull()).select(*key, F.col(value).cast("double").alias("_sf_x"))
    indexed = row_index(kept, list(key), out="_sf_pos")
    m = kept.count()
    if m == 0:
        raise ValueError("no values to resample")
    spark = values.sparkSession
    plan = spark.createDataFrame([(int(s),) for s in sizes], "sample_size int")
    draws = plan.select(
        "sample_size", F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))).alias("replicate")
    ).select("sample_size", "replicate", F.explode(F.sequence(F.lit(1), F.col("sample_size"))).alias("_sf_d"))
    draws = draws.withColumn(
        "_sf_pos",
        (F.floor(keyed_uniform(seed, salt, "sample_size", "replicate", "_sf_d") * F.lit(m)) + 1).cast("long"),
    )
    joined = draws.join(indexed.select("_sf_pos", "_sf_x"), "_sf_pos", "inner")
    return joined.groupBy("sample_size", "replicate").agg(F.avg("_sf_x").alias("mean"))


def sampling_distribution(means: DataFrame) -> DataFrame:
    """Count, mean and sample SD of replicate means per sample size."""
    return means.groupBy("sample_size").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.avg("mean").alias("mean_of_means"),
        F.stddev_samp("mean").alias("sd_of_means"),
    )


def _last_numbers(uniforms: DataFrame, column: str, ranks: Sequence[int]) -> dict[int, float] | None:
    """The value of ``column`` at each of these ranks from 1, or None if equal values stand across a rank.

    Rows are counted in narrow ranges first, so only the few values of a range that holds a rank are
    looked at.  Rank 0 gets -1, and a rank from the number of rows on gets 1.
    """
    cell = F.floor(F.col(column) * F.lit(SPLIT_CELLS))
    before, total = {}, 0
    for at, n in sorted((r["cell"], r["n"]) for r in uniforms.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()):
        if any(total < rank <= total + n for rank in ranks):
            before[at] = total
        total += n
    found = {0: -1.0}
    if before:
        values = uniforms.where(cell.isin(list(before))).groupBy(column, cell.alias("cell")).agg(F.count("*").alias("n")).collect()
        for r in sorted(values, key=lambda r: r[column]):
            before[r["cell"]] += r["n"]
            found[before[r["cell"]]] = r[column]
    found |= {rank: 1.0 for rank in ranks if rank >= total}
    return found if all(rank in found for rank in ranks) else None


def exact_split(
    df: DataFrame, key: Sequence[str], sizes: Sequence[tuple[str, int]], seed: int, salt: str = "split",
    out: str = "split", number: str | None = None,
) -> DataFrame:
    """Assign rows to named parts of exact sizes, uniformly at random.

    Rows are ranked by their keyed uniform number; the first ``sizes[0][1]``
    ranks take the first name, and so on.  ``key`` must identify rows.  The last number
    of each part decides, without sorting the rows; only if it is not unique are they ranked.
    A table may hold these numbers already, in the column ``number``, which is dropped.
    """
    uppers = list(accumulate(int(size) for _, size in sizes))
    u = (F.col(number) if number else keyed_uniform(seed, salt, *key)).alias("_sf_u")
    work, position, ends = df.select(*[c for c in df.columns if c != number], u), "_sf_u", _last_numbers(df.select(u), "_sf_u", uppers)
    if ends is None:
        work, position, ends = row_index(work, ["_sf_u", *key], out="_sf_rank"), "_sf_rank", {upper: upper for upper in uppers}
    expr = None
    for (name, _), upper in zip(sizes, uppers):
        cond = F.col(position) <= F.lit(ends[upper])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return work.withColumn(out, expr).drop("_sf_u", "_sf_rank")
