"""Several tables written together, exactly once per batch of a stream.

A batch may run again after a stop.  Each try writes all tables into a new folder, so nothing is
ever replaced, and a try counts once all of its tables are finished.  A batch that has a finished
try is not written again, and readers take one finished try per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def finished_tries(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[int, str]:
    """The folder of one finished try for every batch that has one."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    found = {}
    for batch in fs.listStatus(root) if fs.exists(root) else []:
        tries = sorted(t.getPath().toString() for t in fs.listStatus(batch.getPath()))
        done = [t for t in tries if all(fs.exists(path(f"{t}/{name}/_SUCCESS")) for name in names)]
        if done:
            found[int(batch.getPath().getName().removeprefix("batch="))] = done[0]
    return found


def write_once(folder: str, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
    """Write the tables of a batch under ``folder``, unless an earlier try has finished them."""
    spark = next(iter(tables.values())).sparkSession
    if batch_id in finished_tries(spark, folder, list(tables)):
        return
    own = f"{folder}/batch={batch_id}/{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{own}/{name}")


def read_batches(spark: SparkSession, folder: str, name: str, names: Sequence[str], schema: str) -> DataFrame:
    """All rows of the table ``name`` from the finished batches; ``names`` are all tables written with it."""
    tries = finished_tries(spark, folder, names)
    return spark.read.schema(schema).parquet(*[f"{t}/{name}" for t in tries.values()]) if tries else spark.createDataFrame([], schema)
