"""Keep the latest delivery per key, as a table that merges new batches.

``latest_per_key`` reduces any set of deliveries to one row per key with
``max_by`` over a struct of all columns.  Rows are dealt out by key first, so
one exchange and one sort by key serve both halves of the aggregation.  Applying
it to (current table + new deliveries) is an idempotent, order-insensitive
merge: re-running a batch, or applying batches in another order, gives the
same table.  Each merge writes a new numbered version folder; readers take
the highest finished version, so a half-written merge is never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.operators.joins import read_bytes
from statforge.operators.ordering import default_buckets

# Stored bytes whose rows one task sorts; in memory they can take twenty times as much.
TASK_BYTES = 8 * 1024 * 1024


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (equal ones must be copies)."""
    key = list(key)
    others = [c for c in df.columns]
    # Dealt by key first, each task sorts a bounded share instead of all rows of a large input file.
    tasks = -(-(read_bytes(df) or 0) // TASK_BYTES)
    dealt = df.repartition(tasks, *key) if tasks > default_buckets(df) else df.repartition(*key)
    packed = dealt.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order)).alias("_sf_row"))
    return packed.select("_sf_row.*")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, table: str) -> list[int]:
    """Finished version numbers of a versioned table folder, ascending."""
    fs, p = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version="):
            done = spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def next_version(spark: SparkSession, table: str) -> int:
    """A version number above all that were ever started, finished or not."""
    fs, p = _fs(spark, table)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return 1 + max([int(n.split("=", 1)[1]) for n in names if n.startswith("version=")], default=0)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The highest finished version, or None."""
    done = versions(spark, table)
    return spark.read.parquet(f"{table}/version={done[-1]}") if done else None


def merge_latest(spark: SparkSession, table: str, deliveries: DataFrame, key: Sequence[str], order: str) -> int:
    """Merge deliveries into the table as its next version; returns the version written.

    Merging the same deliveries again gives an equal table, so a batch that a
    stream replays after a failure needs no bookkeeping, and no batch is ever
    taken for one that the table already holds.
    """
    version = next_version(spark, table)
    base = read_current(spark, table)
    cols = deliveries.columns
    merged = deliveries if base is None else base.select(*cols).unionByName(deliveries.select(*cols))
    latest_per_key(merged, key, order).write.parquet(f"{table}/version={version}")
    return version
