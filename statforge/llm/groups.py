"""Work on groups of rows inside tasks, and connected components of links between rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.llm.tables import saved


def per_group(df: DataFrame, keys: list[str], body: Callable[[pa.Table], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``body`` to each group of rows with equal integer ``keys``.

    Groups arrive as stretches of sorted partitions, which costs far less than a
    call from Spark for each group when most hold a handful of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
            change = np.zeros(batch.num_rows, bool)
            for c in columns:
                change[1:] |= c[1:] != c[:-1]
            if held:
                last = held[-1].slice(held[-1].num_rows - 1)
                change[0] = any(last.column(k)[0].as_py() != c[0] for k, c in zip(keys, columns))
            cuts = [*np.flatnonzero(change), batch.num_rows]
            if cuts[0]:
                held.append(batch.slice(0, cuts[0]))
            for start, end in zip(cuts, cuts[1:]):
                if held:
                    yield from done(held)
                held = [batch.slice(start, end - start)]
        if held:
            yield from done(held)

    def done(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = body(pa.Table.from_batches(parts))
        if out is not None and out.num_rows:
            yield from out.to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def forest(n: int, pairs: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` rows the first row of its component; ``pairs`` gives a row and the earlier ones it is linked to."""
    root = np.arange(n)
    for i, linked in pairs:
        if len(linked):
            met = np.unique(root[linked])
            root[i] = met[0]
            if len(met) > 1:
                root[: i + 1][np.isin(root[: i + 1], met)] = met[0]
    return root


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, component) per linked node.

    ``component`` is the smallest node that can be reached.  In turns, every node
    hands its larger and then its smaller neighbours to the smallest one it knows,
    until each component is a star; a chain of n links takes about log n turns.
    """
    now = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        new_mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_mark == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b")).distinct()
        mark = new_mark
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = saved(smaller.union(least).distinct())
