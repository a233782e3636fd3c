"""Joining a large table to a table with one row per key.

Many operators attach per-group numbers (fences, allocations, likelihoods,
per-value answers) to the rows of a large table.  When a key is hot (one
state, one value or one year holding a third of the rows), a shuffle join
sends all of its rows to one task.  :func:`join_per_key` broadcasts the
per-key side when Catalyst's size estimate for it (an upper bound for the
aggregated tables used here, computed without running a job) is within a
stated byte bound.  Above the bound it is a shuffle join, which adaptive
execution re-plans with measured sizes and whose skewed partitions it splits.

The planned size of a table that was itself joined can be far above its real one.
:func:`join_per_group` therefore computes the per-key table first and counts it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge.session import checkpoint_dir

# Planned size of a per-key table that may be broadcast to every task.
BROADCAST_BYTES = 32 * 1024 * 1024
# Counted rows of a few numbers each that may be.
BROADCAST_ROWS = 100_000


def planned_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` in bytes, or None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def read_bytes(df: DataFrame) -> int | None:
    """Size of the tables that ``df`` reads, or None if Spark cannot tell before reading them."""
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        size = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    except Exception:
        return None
    return size if size < 2**62 else None  # Spark's stand-in for an unknown size is about 2**63


def join_per_key(
    big: DataFrame,
    per_key: DataFrame,
    on: Sequence[str] | Column | list,
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join ``big`` to ``per_key``, broadcasting ``per_key`` when its planned size is within ``max_bytes``."""
    size = planned_bytes(per_key)
    side = F.broadcast(per_key) if size is not None and size <= max_bytes else per_key
    return big.join(side, on, how)


def join_per_group(big: DataFrame, per_group: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join ``big`` to ``per_group``, a few numbers per group, broadcasting it when it has few rows."""
    checkpoint_dir(big.sparkSession)
    per_group = per_group.checkpoint()
    few = per_group.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return big.join(F.broadcast(per_group) if few else per_group, on)
