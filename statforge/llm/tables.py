"""Helpers shared by the operators: saved intermediate tables, small joins, local names."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge.session import checkpoint_dir

# Rows of a per-group table (sources, directories, words) that may be sent to every task.
SMALL_ROWS = 100_000
# Rows that a Python worker gets at once: texts can be long, and several workers share an executor.
BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder; later steps read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``saved``, but as a Parquet table, which takes far less room for long rows."""
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_short_batches(df: DataFrame) -> DataFrame:
    """Let the session hand long rows to Python workers a few hundred at a time, which bounds their memory."""
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(BATCH_SETTING, str(BATCH_ROWS))
    return df


def small(df: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Save a table of one row per group and mark it for broadcast if it has at most ``max_rows`` rows.

    A longer table is returned as it is: joins with it shuffle, and adaptive
    execution splits their skewed partitions.
    """
    kept = saved(df)
    return F.broadcast(kept) if kept.limit(max_rows + 1).count() <= max_rows else kept


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def with_struct(df: DataFrame, name: str, fields: dict[str, Column]) -> DataFrame:
    """Add the struct column ``name``; a column of that name is replaced."""
    return df.withColumn(name, F.struct(*[c.alias(k) for k, c in fields.items()]))
