"""Session helpers: shared scratch folders and table paths."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder every executor can reach.
    Only a local-mode session without the setting gets a fresh temporary
    folder of its own, so that examples and tests run out of the box.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs"
        )
    local = tempfile.mkdtemp(prefix="statforge-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one job's output."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "outputs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(data_dir: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


# Rows per partition for inputs that an iterative fit scans many times.
ROWS_PER_ITERATION_PARTITION = 32_768


def cached_for_iterations(df, rows_per_partition: int = ROWS_PER_ITERATION_PARTITION):
    """Cache ``df`` in about one partition per ``rows_per_partition`` rows.

    An iterative fit scans its input once per step; many tiny partitions would
    cost more than their rows.  The number of partitions depends on the number of
    rows alone.  Returns (cached frame, row count).
    """
    import math

    probe = df.cache()
    n = probe.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    if probe.rdd.getNumPartitions() == parts:
        return probe, n
    packed = probe.repartition(parts).cache()
    packed.count()
    probe.unpersist()
    return packed, n
