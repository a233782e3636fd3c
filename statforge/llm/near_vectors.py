"""Near-duplicate embeddings by a graph index: all vectors whose cosine reaches a threshold.

Vectors go to the shards of their nearest cluster centres, several each, so that
shards overlap.  In each shard every vector is tied to near ones, pruned so that
none of them is reached better through another (the robust rule of flat graph
indexes).  The lists of all shards are united.  Then every vector is searched for:
from the shard's medoid greedily towards it, and around it for as long as vectors
in range turn up.  The links found join vectors into families, across all shards.

Within each family all vectors are compared in double precision, in blocks, so that
its links are complete however large it is.  They are counted, not listed.

A recall audit compares a sample of vectors with all others exactly.  If it finds too
few links, the work is repeated with more overlap, and in the end without an index:
then all vectors are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.llm.groups import components, forest, per_group
from statforge.llm.near_duplicates import in_blocks
from statforge.llm.tables import saved
from statforge.session import read_table

THRESHOLD = 0.95
SHARD, MAX_CENTRES = 1500, 20_000
NEIGHBOURS, POOL, ALPHA = 24, 96, 1.2
BEAM, STEPS = 8, 30
# Vectors this much below the threshold still lead on to others, but are no links.
SLACK = 0.03
AUDIT_SAMPLE, LEAST_RECALL, MOST_OVERLAP = 200, 0.95, 32
# Rows of a family that are compared at once with as many others, and rows of one matrix product.
BLOCK, TILE = 2000, 256


def unit_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """Usable vectors as (key, unit): double precision bytes of length one.  Null, zero and unfinished ones drop out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, units = [], []
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                x = np.array(v.as_py(), np.float64)
                largest = np.abs(x).max() if len(x) else 0
                if np.isfinite(largest) and largest > 0:
                    x = x / largest
                    keys.append(k)
                    units.append((x / np.linalg.norm(x)).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(units, pa.binary())], ["key", "unit"])

    whole = F.col(key).isNotNull() & F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    return table.where(whole).select(F.col(key).cast("bigint").alias("key"), F.col(vector).cast("array<double>")).mapInArrow(run, "key bigint, unit binary")


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def _sharded(reps: DataFrame, overlap: int) -> DataFrame:
    """Each vector with the numbers of its ``overlap`` nearest centres, which are vectors drawn by a hash."""
    n = reps.count()
    wanted = min(MAX_CENTRES, max(1, n * overlap // SHARD))
    draw = F.shiftrightunsigned(F.xxhash64("unit"), 11) / F.lit(2.0**53)
    drawn = reps.where(draw < min(1.0, 2 * (wanted + 20) / max(n, 1))).select("unit", "length").orderBy(F.xxhash64("unit")).limit(wanted).collect()
    centres = {}
    for length in {r["length"] for r in drawn}:
        same = [i for i, r in enumerate(drawn) if r["length"] == length]
        centres[length] = (np.array(same, np.int32), np.array([np.frombuffer(drawn[i]["unit"], np.float64) for i in same]).astype(np.float32))

    def nearest(units: pa.Array) -> pa.Array:
        out: list = []
        for u in units.to_pylist():
            ids, at = centres.get(len(u), (None, None))
            if ids is None:
                out.append([-len(u)])
                continue
            near = at @ np.frombuffer(u, np.float64).astype(np.float32)
            top = np.argpartition(-near, overlap)[:overlap] if len(near) > overlap else np.arange(len(near))
            out.append(sorted(ids[top].tolist()))
        return pa.array(out, pa.list_(pa.int32()))

    return saved(reps.withColumn("shards", F.arrow_udf(nearest, "array<int>")(F.col("unit"))))


def pruned_neighbours(x: np.ndarray, pool: int = POOL, keep: int = NEIGHBOURS, alpha: float = ALPHA) -> list[np.ndarray]:
    """Robustly pruned neighbour list of each row: nearest first, without those that a kept one is much nearer to."""
    n, lists = len(x), []
    pool = min(pool, n - 1)
    for start in range(0, n, 512):
        near = x[start : start + 512] @ x.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        best = np.argpartition(-near, pool - 1, axis=1)[:, :pool] if pool < n - 1 else np.argsort(-near, axis=1)[:, :pool]
        far = 1 - np.take_along_axis(near, best, axis=1)
        order = np.argsort(far, axis=1, kind="stable")
        best, far = np.take_along_axis(best, order, axis=1), np.take_along_axis(far, order, axis=1)
        for ids, distance in zip(best, far):
            between = 1 - x[ids] @ x[ids].T
            alive, kept = np.ones(len(ids), bool), []
            while alive.any() and len(kept) < keep:
                i = int(alive.argmax())
                kept.append(ids[i])
                alive &= alpha * between[i] > distance
                alive[i] = False
            lists.append(np.array(kept))
    return lists


def search(x: np.ndarray, lists: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, found) of rows with a cosine of at least ``threshold``, by range-expanding greedy search."""
    n = len(x)
    width = max(map(len, lists), default=0)
    if n < 2 or not width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    graph = np.full((n, width), -1)
    for i, ids in enumerate(lists):
        graph[i, : len(ids)] = ids
    # Greedy walk of all queries at once: each opens the nearest vector that it has not opened yet.
    queries = np.arange(n)
    beam = np.full((n, BEAM), -1)
    beam[:, 0] = np.argmax(x @ x.mean(axis=0))
    near = np.full((n, BEAM), -3.0)
    near[:, 0] = np.einsum("ij,ij->i", x, x[beam[:, 0]])
    opened = np.zeros((n, BEAM), bool)
    for _ in range(STEPS):
        todo = np.where(opened | (beam < 0), -4.0, near)
        place = todo.argmax(axis=1)
        active = np.flatnonzero((todo[queries, place] > -4) & (near.max(axis=1) < threshold))
        if not len(active):
            break
        opened[active, place[active]] = True
        new = graph[beam[active, place[active]]]
        fresh = (new >= 0) & ~(new[:, :, None] == beam[active][:, None, :]).any(axis=2)
        value = np.where(fresh, np.einsum("qd,qkd->qk", x[active], x[new]), -3.0)
        every, ids = np.hstack([near[active], value]), np.hstack([beam[active], np.where(fresh, new, -1)])
        done = np.hstack([opened[active], np.zeros_like(fresh)])
        top = np.argsort(-every, axis=1, kind="stable")[:, :BEAM]
        near[active], beam[active], opened[active] = (np.take_along_axis(a, top, axis=1) for a in (every, ids, done))
    # From what is in range, and from the query's own place, go on to neighbours while they are in range.
    q, place = np.nonzero(near >= threshold - SLACK)
    front = np.unique(np.concatenate([q * n + beam[q, place], queries * n + queries]))
    first = front[(front // n != front % n) & (np.einsum("ij,ij->i", x[front // n], x[front % n]) >= threshold)]
    seen, links = front, []
    while len(front):
        q, at = front // n, front % n
        next_ids = graph[at]
        pairs = np.unique((q[:, None] * n + next_ids)[next_ids >= 0])
        pairs = pairs[~np.isin(pairs, seen, assume_unique=True)]
        value = np.concatenate([np.einsum("ij,ij->i", x[p // n], x[p % n]) for p in np.array_split(pairs, len(pairs) // 200_000 + 1)])
        front = pairs[value >= threshold - SLACK]
        seen = np.concatenate([seen, front])
        links.append(pairs[value >= threshold])
    found = np.concatenate([first, *links])
    both = np.unique(np.concatenate([found, found % n * n + found // n]))
    return both // n, both % n


def _links(reps: DataFrame, overlap: int, threshold: float) -> DataFrame:
    """Rows (a, b) that join vectors linked within a shard."""
    sharded = _sharded(reps, overlap)
    members = sharded.select("rep", "unit", F.explode("shards").alias("shard"))
    blocks = saved(in_blocks(members, "shard", "rep"))
    keys = ["shard", "x", "y"]

    def build(table: pa.Table) -> pa.Table | None:
        reps, x = table.column("rep").to_numpy(), _matrix(table.column("unit"))
        if len(reps) < 2:
            return None
        lists = pruned_neighbours(x)
        return pa.table({"rep": reps, "near": pa.array([reps[ids] for ids in lists], pa.list_(pa.int64()))})

    graph = per_group(blocks.select(*keys, "rep", "unit"), keys, build, "rep bigint, near array<bigint>")
    united = graph.select("rep", F.explode("near").alias("near")).distinct().groupBy("rep").agg(F.collect_list("near").alias("near"))

    def walk(table: pa.Table) -> pa.Table | None:
        order = np.argsort(table.column("rep").to_numpy(), kind="stable")
        table = table.take(pa.array(order))
        reps = table.column("rep").to_numpy()
        vectors, lists = _matrix(table.column("unit")), []
        for near in table.column("near").to_pylist():
            near = np.array(near or [], np.int64)
            place = np.minimum(np.searchsorted(reps, near), len(reps) - 1)
            lists.append(place[reps[place] == near])
        a, b = search(vectors, lists, threshold)
        if not len(a):
            return None
        starts = np.searchsorted(a, np.arange(len(reps) + 1))
        root = forest(len(reps), ((i, (linked := b[starts[i] : starts[i + 1]])[linked < i]) for i in range(len(reps))))
        tied = root != np.arange(len(reps))
        return pa.table({"a": reps[tied], "b": reps[root[tied]]})

    placed = blocks.join(united, "rep", "left").select(*keys, "rep", "unit", "near")
    return per_group(placed, keys, walk, "a bigint, b bigint")


def _compared(members: DataFrame, threshold: float) -> DataFrame:
    """All links within each ``family``: rows (a, b, null) join linked vectors, rows (a, null, n) count a's linked vectors, copies included."""
    keys = ["family", "x", "y"]

    def compare(table: pa.Table) -> pa.Table | None:
        table = table.take(pa.array(np.lexsort([table.column(c).to_numpy() for c in ("rep", "side")])))
        reps, copies, side = (table.column(c).to_numpy() for c in ("rep", "copies", "side"))
        vectors, n = _matrix(table.column("unit")), np.zeros(len(reps))
        x, y = (table.column(c)[0].as_py() for c in ("x", "y"))
        # A block meets itself where x = y; else the rows of y meet those of x, which come first.
        first = 0 if x == y else int(np.searchsorted(side, y))
        end = len(reps) if x == y else first

        def linked() -> Iterator[tuple[int, np.ndarray]]:
            for start in range(first, len(reps), TILE):
                rows = slice(start, start + TILE)
                near = vectors[rows] @ vectors[:end].T >= threshold
                if x == y:
                    near[np.arange(len(near)), np.arange(start, start + len(near))] = False
                ones = near.astype(np.float64)
                n[rows] += ones @ copies[:end]
                if x != y:
                    n[:end] += copies[rows] @ ones
                for i, row in enumerate(near, start):
                    yield i, np.flatnonzero(row[:i])

        root = forest(len(reps), linked())
        tied, some = root != np.arange(len(reps)), n > 0
        return pa.table({
            "a": np.concatenate([reps[tied], reps[some]]),
            "b": pa.array([*reps[root[tied]].tolist(), *[None] * int(some.sum())], pa.int64()),
            "n": pa.array([*[None] * int(tied.sum()), *n[some].astype(np.int64).tolist()], pa.int64()),
        })

    blocks = in_blocks(members, "family", "rep", BLOCK).select(*keys, "side", "rep", "copies", "unit")
    return saved(per_group(blocks, keys, compare, "a bigint, b bigint, n bigint"))


def recall(reps: DataFrame, counts: DataFrame, threshold: float, sample: int = AUDIT_SAMPLE) -> float:
    """Share of the exact links that ``counts`` (a, n) holds, over about ``sample`` vectors compared with all others.

    The share is taken over all links, as a mean over linked vectors, and as a mean in
    which each group of near vectors weighs about the same; the least of the three counts.
    """
    drawn = reps.orderBy(F.xxhash64("rep")).limit(sample).select("rep", "unit").collect()
    wanted: dict[int, list] = {}
    for r in drawn:
        wanted.setdefault(len(r["unit"]), []).append(r)
    sides = {size: (np.array([r["rep"] for r in rows]), np.array([np.frombuffer(r["unit"], np.float64) for r in rows])) for size, rows in wanted.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {int(k): 0 for ids, _ in sides.values() for k in ids}
        for batch in batches:
            for k, copies, u in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                ids, at = sides.get(len(u), (None, None))
                if ids is not None:
                    for i in ids[at @ np.frombuffer(u, np.float64) >= threshold]:
                        total[int(i)] += copies * (int(i) != k)
        yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int64()), pa.array([*total.values()], pa.int64())], ["a", "exact"])

    exact = reps.select("rep", "copies", "unit").mapInArrow(compare, "a bigint, exact bigint").groupBy("a").agg(F.sum("exact").alias("exact"))
    share = F.least("exact", F.coalesce("n", F.lit(0))) / F.col("exact")
    weights = [F.col("exact"), F.lit(1), 1 / (F.col("exact") + 1)]
    means = exact.where("exact > 0").join(counts, "a", "left").agg(*[F.sum(share * w) / F.sum(w) for w in weights]).first()
    return 1.0 if means[0] is None else min(means)


def near_vector_classes(table: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD, overlap: int = 4) -> DataFrame:
    """One row per vector: key, n_links, component_id, kept.

    ``n_links`` counts the other vectors with a cosine of at least ``threshold``,
    ``component_id`` is the smallest key that can be reached by links, and ``kept``
    marks it.  Null and zero vectors and those with null or non-finite components are
    linked with nothing, nor are vectors of different length.  Rows with a null key are
    left out; repeated rows count as several vectors of one name.
    """
    units = saved(unit_vectors(table, key, vector).select("key", "unit", F.xxhash64("unit").alias("h1"), F.xxhash64(F.lit(1), "unit").alias("h2")))
    classes = saved(units.groupBy("h1", "h2").agg(F.min("key").alias("rep"), F.count(F.lit(1)).alias("copies")))
    reps = saved(classes.join(units, ["h1", "h2"]).where("key = rep").select("rep", "copies", "unit", F.octet_length("unit").alias("length")).dropDuplicates(["rep"]))
    while True:
        indexed = overlap <= MOST_OVERLAP
        if indexed:
            labels = saved(components(_links(reps, overlap, threshold)))
            members = reps.join(labels, F.col("rep") == F.col("node")).withColumnRenamed("component", "family")
        else:
            members = reps.withColumn("family", F.col("length").cast("bigint"))
        found = _compared(members, threshold)
        counts = saved(found.where("b is null").groupBy("a").agg(F.sum("n").alias("n")))
        if not indexed:
            labels = components(found.where("b is not null").select("a", "b"))
        if not indexed or recall(reps, counts, threshold) >= LEAST_RECALL:
            break
        overlap *= 2
    named = classes.join(labels, F.col("rep") == F.col("node"), "left").join(counts, F.col("rep") == F.col("a"), "left").select(
        "h1", "h2", F.coalesce("component", "rep").alias("component_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    linked = units.select("key", "h1", "h2").join(named, ["h1", "h2"]).select("key", "n_links", "component_id")
    every = table.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("key"))
    rest = every.join(units.select("key"), "key", "left_anti").select("key", F.lit(0).cast("bigint").alias("n_links"), F.col("key").alias("component_id"))
    return linked.union(rest).select(F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings: vec_id, n_links, component_id, kept."""
    return near_vector_classes(read_table(spark, data_dir, "embeddings"))
