"""Global order without a single partition.

Spark tables have no row order, and a window with no ``partitionBy`` moves
every row into one task.  :func:`running_total` instead cuts the order into
ranges at approximate quantiles (a small list of literals), ranks or sums
inside each range in parallel, and adds each range's offset, taken from a table
with one row per range.  The cuts follow the first order column; a value that
fills several ranges by itself is cut further by the next columns.  Row positions (:func:`row_index`),
running sums, ranks by a random key and cumulative counts all build on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows drawn for each range, to find cuts through several columns or texts.
DRAWN_PER_RANGE = 100
# A table of so few rows is ordered in one task.
ONE_RANGE_ROWS = 20_000


def default_buckets(df: DataFrame) -> int:
    spark = df.sparkSession
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        n = 8
    return max(1, n)


def range_boundaries(df: DataFrame, col: str, n_buckets: int) -> list[float]:
    """Approximate quantile cut points of ``col`` (a few literals on the driver)."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = df.agg(
        F.percentile_approx(F.col(col).cast("double"), probs, 10000).alias("b")
    ).first()
    values = row["b"] if row is not None and row["b"] is not None else []
    return sorted({float(v) for v in values if v is not None and not math.isnan(v)})


def bucket_of(x: Column, bounds: Sequence[float]) -> Column:
    """Index of the range holding ``x``: bucket i is [bounds[i-1], bounds[i])."""
    return first_true([x < F.lit(b) for b in bounds])


def first_true(tests: Sequence[Column]) -> Column:
    """Index of the first true one of ``tests``, each of which implies the next; their number if none is true.

    Built as a balanced tree of comparisons, so it costs log2(ranges) per row
    and stays a codegen expression.
    """

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(tests[mid - 1], build(lo, mid - 1)).otherwise(build(mid, hi))

    return build(0, len(tests))


def comparable(df: DataFrame, col: str) -> Column:
    """``col`` in a form whose values keep their order as Python values and as literals."""
    if df.schema[col].dataType.simpleString() in ("date", "timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(col).cast("timestamp"))
    return F.col(col)


def comes_before(columns: Sequence[Column], values: Sequence, descending: bool) -> Column:
    """Whether a row's ``columns`` stand before ``values`` in sorted order, the first difference deciding."""
    result = F.lit(False)
    for c, v in reversed(list(zip(columns, values))):
        # null is the smallest value: first when ascending, last when descending
        if v is None:
            nearer = c.isNotNull() if descending else F.lit(False)
        else:
            nearer = F.coalesce(c > F.lit(v), F.lit(False)) if descending else F.coalesce(c < F.lit(v), F.lit(True))
        result = nearer | (c.eqNullSafe(F.lit(v)) & result)
    return result


def ordered_range(df: DataFrame, order_by: Sequence[str], n_ranges: int, descending: bool = False, one_range_rows: int = 0) -> Column:
    """Number of the range that holds a row: about ``n_ranges`` of similar size, in ``order_by`` order.

    Costs one job if the first column is a number without frequent values.  Otherwise a second job
    draws some rows, and their values in all order columns make the cuts.  Rows equal in all
    order columns stay together.  A table of at most ``one_range_rows`` rows is a single range.
    """
    if n_ranges <= 1:
        return F.lit(0)
    first = comparable(df, order_by[0])
    number, cuts = None, F.lit(None)
    if df.schema[order_by[0]].dataType.simpleString() != "string":
        number = first.cast("double")
        # NaN is the largest number to Spark and null the smallest, so both turn round with the order
        number = F.coalesce(F.when(F.isnan(number), F.lit(-math.inf)).otherwise(-number), F.lit(math.inf)) if descending else F.coalesce(number, F.lit(-math.inf))
        cuts = F.percentile_approx(number, [i / n_ranges for i in range(1, n_ranges)], 10000)
    n_rows, found = df.agg(F.count(F.lit(1)), cuts).first()
    if n_rows <= one_range_rows:
        return F.lit(0)
    if found and len(set(found)) == len(found):
        return bucket_of(number, found)

    columns = [comparable(df, c) for c in order_by]
    drawn = df.select(*[c.alias(f"_{i}") for i, c in enumerate(columns)])
    if n_rows > n_ranges * DRAWN_PER_RANGE:
        drawn = drawn.sample(n_ranges * DRAWN_PER_RANGE / n_rows, seed=0)
    rows = sorted(map(tuple, drawn.collect()), key=lambda row: [(v is not None, v != v, 0 if v is None or v != v else v) for v in row], reverse=descending)
    picked = [row for row, _ in groupby(rows[len(rows) * i // n_ranges] for i in range(1, n_ranges))] if rows else []

    def shared(i: int) -> int:
        """Columns in which cut ``i`` equals the one before it."""
        return len(list(takewhile(lambda pair: pair[0] == pair[1], zip(picked[i - 1], picked[i])))) if 0 < i < len(picked) else 0

    # Each cut looks at no more columns than it takes to tell it from its neighbours.
    return first_true([comes_before(columns, row[:1 + max(shared(i), shared(i + 1))], descending) for i, row in enumerate(picked)])


def running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weights: Sequence[str] | None = None,
    partition_by: Sequence[str] = (),
    out: Sequence[str] | None = None,
    n_buckets: int | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add inclusive running sums of ``weights`` in ``order_by`` order.

    With no weights it adds ``out[0]`` (default ``position``), the 1-based row
    position.  Order columns must be non-null and numeric in the first column;
    later order columns break ties, and should make the order total.
    ``partition_by`` restarts the sums per group.  ``descending`` reverses the
    order of every order column.
    """
    order_by = list(order_by)
    partition_by = list(partition_by)
    weights = list(weights) if weights else []
    if out is None:
        out = [f"cum_{w}" for w in weights] if weights else ["position"]
    out = list(out)
    nb, small = (default_buckets(df), ONE_RANGE_ROWS) if n_buckets is None else (n_buckets, 0)

    if descending:
        orders = [F.col(c).desc() for c in order_by]
    else:
        orders = [F.col(c).asc() for c in order_by]
    work = df.withColumn("_sf_b", ordered_range(df, order_by, nb, descending, small))

    w_in = (
        Window.partitionBy(*partition_by, "_sf_b")
        .orderBy(*orders)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    wcols = [F.col(w) for w in weights] if weights else [F.lit(1).cast("long")]
    local_names = [f"_sf_l{i}" for i in range(len(wcols))]
    for name, wc in zip(local_names, wcols):
        work = work.withColumn(name, F.sum(wc).over(w_in))

    totals = work.groupBy(*partition_by, "_sf_b").agg(
        *[F.sum(wc).alias(f"_sf_t{i}") for i, wc in enumerate(wcols)]
    )
    w_off = (
        Window.partitionBy(*partition_by)
        .orderBy("_sf_b")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *partition_by,
        "_sf_b",
        *[
            F.coalesce(F.sum(f"_sf_t{i}").over(w_off), F.lit(0)).alias(f"_sf_o{i}")
            for i in range(len(wcols))
        ],
    )
    joined = work.join(offsets, on=[*partition_by, "_sf_b"], how="inner")
    for i, name in enumerate(out):
        joined = joined.withColumn(name, F.col(f"_sf_l{i}") + F.col(f"_sf_o{i}"))
    drop = ["_sf_b"] + local_names + [f"_sf_o{i}" for i in range(len(wcols))]
    return joined.drop(*[c for c in drop if c in joined.columns])


def row_index(
    df: DataFrame,
    order_by: Sequence[str],
    out: str = "position",
    partition_by: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Gap-free 1-based positions in ``order_by`` order."""
    return running_total(
        df, order_by, None, partition_by=partition_by, out=[out], n_buckets=n_buckets
    )


def distinct_in_order(df: DataFrame, col: str, order_by: str) -> DataFrame:
    """Distinct values of ``col`` in order of first appearance."""
    firsts = df.groupBy(col).agg(
        F.min(order_by).alias("first_" + order_by), F.count(F.lit(1)).alias("n")
    )
    return row_index(firsts, ["first_" + order_by], out="appearance_rank")


def order_by_levels(df: DataFrame, col: str, levels: Sequence) -> Column:
    """Sort key placing ``col`` in a caller-defined level order, others last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col))
    return F.when(pos > 0, pos).otherwise(F.lit(len(levels) + 1))


def head(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a stated order; a top-n report, not a cap."""
    return df.orderBy(*order_by).limit(n)


def previous_level(levels: DataFrame, col: str, order_col: str) -> DataFrame:
    """Each distinct level with its predecessor in ``order_col`` order."""
    ranked = row_index(levels, [order_col], out="_rank")
    prev = ranked.select(
        (F.col("_rank") + 1).alias("_rank"), F.col(col).alias("previous_" + col)
    )
    return ranked.join(prev, "_rank", "left").drop("_rank")
