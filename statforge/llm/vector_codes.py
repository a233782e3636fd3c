"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by k-means, one per part, in whole numbers, so the result does not
depend on how the rows are dealt to tasks.  Every task first puts the parts of some thousand
vectors into a tree of balls that know the sum and the count of their points.  The trees are
built once, from the middle out: anchors far from each other gather the points around them,
neighbouring anchors merge up to one root, and large anchors are divided in the same way.

A round of k-means sends the entries down each tree.  A ball hands its children only those
entries that can still be nearest to one of its points.  Once a single entry is left, the ball
belongs to it as a whole, and its sum and count are all that the round needs.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from statforge.llm.tables import small, stored
from statforge.session import read_table

# Whole-number steps of a component of size 1.
STEPS = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Vectors of a tree, and points that a ball may hold without being divided.
BLOCK_ROWS, LEAF_POINTS = 4096, 24
# Relative doubt in a comparison of rounded distances; a ball keeps entries within it.
ROUNDING = 1e-9


@dataclass
class BallTree:
    """Balls over whole-number points, parents before children; each holds a run of ``points``."""

    points: np.ndarray  # in the order of the leaves
    row: np.ndarray  # where each point stood before
    parent: np.ndarray
    start: np.ndarray
    end: np.ndarray
    leaf: np.ndarray
    total: np.ndarray  # sum of a ball's points
    radius: np.ndarray  # around their mean

    def levels(self) -> Iterator[np.ndarray]:
        """The balls at each depth."""
        depth = np.zeros(len(self.parent), int)
        for i in range(1, len(depth)):
            depth[i] = depth[self.parent[i]] + 1
        order = np.argsort(depth, kind="stable")
        return iter(np.split(order, np.flatnonzero(np.diff(depth[order])) + 1))


def anchors(points: np.ndarray) -> list[np.ndarray]:
    """Divide points among about sqrt(n) anchors: each new one is the point farthest from its own."""
    pivots = [int(np.argmax(((points - points.mean(axis=0)) ** 2).sum(axis=1)))]
    owner, near = np.zeros(len(points), int), np.sqrt(((points - points[pivots[0]]) ** 2).sum(axis=1))
    for new in range(1, ceil(sqrt(len(points)))):
        far = int(np.argmax(near))
        if near[far] == 0:
            break
        between = np.sqrt(((points[pivots] - points[far]) ** 2).sum(axis=1))
        # Points less than half way to the new anchor stay, by the triangle inequality.
        open_ = np.flatnonzero(2 * near >= between[owner])
        distance = np.sqrt(((points[open_] - points[far]) ** 2).sum(axis=1))
        won = distance < near[open_]
        owner[open_[won]], near[open_[won]] = new, distance[won]
        pivots.append(far)
    return [found for found in (np.flatnonzero(owner == i) for i in range(len(pivots))) if len(found)]


def merged(groups: list, points: np.ndarray, rows: list[np.ndarray]):
    """Join the two groups with the smallest common ball until one is left; returns nested pairs."""
    n = len(groups)
    centre = np.array([points[r].mean(axis=0) for r in rows])
    radius = np.array([np.sqrt(((points[r] - c) ** 2).sum(axis=1).max()) for r, c in zip(rows, centre)])
    size = np.array([len(r) for r in rows], float)
    cost = np.sqrt(((centre[:, None] - centre[None]) ** 2).sum(axis=2)) + radius[:, None] + radius[None]
    np.fill_diagonal(cost, np.inf)
    groups = list(groups)
    for _ in range(n - 1):
        i, j = divmod(int(np.argmin(cost)), n)
        both = size[i] + size[j]
        middle = (centre[i] * size[i] + centre[j] * size[j]) / both
        radius[i] = max(np.sqrt(((centre[k] - middle) ** 2).sum()) + radius[k] for k in (i, j))
        centre[i], size[i], groups[i] = middle, both, (groups[i], groups[j])
        cost[j], cost[:, j] = np.inf, np.inf
        gone = np.isinf(cost[i])
        cost[i] = np.where(gone, np.inf, np.sqrt(((centre - middle) ** 2).sum(axis=1)) + radius + radius[i])
        cost[:, i] = cost[i]
        last = i
    return groups[last] if n > 1 else groups[0]


def nested(points: np.ndarray, rows: np.ndarray):
    """The tree over some rows: an array of rows for a leaf, else a pair of trees."""
    if len(rows) <= LEAF_POINTS:
        return rows
    found = anchors(points[rows])
    if len(found) == 1:  # equal points
        return rows
    own = [rows[f] for f in found]
    return merged([nested(points, r) for r in own], points, own)


def ball_tree(points: np.ndarray) -> BallTree:
    """Build the tree over whole-number points, one per row."""
    parent, start, end, leaf, order = [], [], [], [], []
    todo, at = [(nested(points.astype(float), np.arange(len(points))), -1)], 0
    while todo:
        tree, above = todo.pop()
        me = len(parent)
        parent.append(above)
        start.append(at)
        end.append(at)
        leaf.append(isinstance(tree, np.ndarray))
        if leaf[-1]:
            order.append(tree)
            at += len(tree)
            while me >= 0:  # every ball around a leaf ends where its last leaf ends
                end[me], me = at, parent[me]
        else:
            todo += [(tree[1], me), (tree[0], me)]
    row, start, end = np.concatenate(order), np.array(start), np.array(end)
    points = points[row]
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])
    total = sums[end] - sums[start]
    centre = total / (end - start)[:, None]
    radius = np.array([np.sqrt(((points[a:b] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(start, end, centre)])
    return BallTree(points, row, np.array(parent), start, end, np.array(leaf), total, radius)


def claimed(tree: BallTree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Give every point its nearest entry, equally near ones to the first.

    Returns the balls that one entry owns as a whole with that entry, and the remaining points with theirs.
    """
    norm, apart = (book.astype(float) ** 2).sum(axis=1), np.sqrt(((book[:, None] - book[None]).astype(float) ** 2).sum(axis=2))
    first = np.unique(book, axis=0, return_index=True)[1]  # a later equal entry is never nearest
    alive = np.zeros((len(tree.parent), len(book)), bool)
    open_ = np.zeros(len(tree.parent), bool)
    balls, owners, points, nearest = [], [], [], []
    for level in tree.levels():
        if tree.parent[level[0]] < 0:
            alive[level[0], first] = open_[level[0]] = True
        else:
            level = level[open_[tree.parent[level]]]
            alive[level], open_[level] = alive[tree.parent[level]], True
        if not len(level):
            break
        centre = tree.total[level] / (tree.end - tree.start)[level, None]
        scale = (centre**2).sum(axis=1)[:, None] + norm
        distance = scale - 2 * centre @ book.T.astype(float)
        best = np.where(alive[level], distance, np.inf).argmin(axis=1)
        # The whole ball lies on the best entry's side of the plane half way to the other.
        beyond = distance - distance[np.arange(len(level)), best][:, None] > 2 * tree.radius[level, None] * apart[best] + ROUNDING * (scale + 1)
        alive[level] &= ~beyond
        owned = alive[level].sum(axis=1) == 1
        balls.append(level[owned])
        owners.append(best[owned])
        open_[level[owned]] = False
        for ball in level[tree.leaf[level] & ~owned]:
            entries = np.flatnonzero(alive[ball])
            run = np.arange(tree.start[ball], tree.end[ball])
            exact = ((tree.points[run][:, None] - book[entries][None]) ** 2).sum(axis=2)
            points.append(run)
            nearest.append(entries[exact.argmin(axis=1)])
    none = np.empty(0, int)
    return np.concatenate([none, *balls]), np.concatenate([none, *owners]), np.concatenate([none, *points]), np.concatenate([none, *nearest])


def ball_trees(vectors: DataFrame, kept: list[str], parts: int) -> DataFrame:
    """Blocks of vectors: the ``kept`` columns of their rows, and one tree per part."""
    others = StructType([vectors.schema[c] for c in kept])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                yield from blocks(waiting)
                waiting = []
        yield from blocks(waiting)

    def blocks(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(waiting).combine_chunks() if sum(map(len, waiting)) else pa.table({})
        for at in range(0, len(rows), BLOCK_ROWS):
            block = rows.slice(at, BLOCK_ROWS).combine_chunks().to_batches()[0]
            points = block.column(len(kept)).flatten().to_numpy().reshape(len(block), -1)
            trees = [pickle.dumps(ball_tree(p)) for p in np.split(points, parts, axis=1)]
            own = pa.StructArray.from_arrays(block.columns[: len(kept)], fields=list(block.schema)[: len(kept)])
            whole = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), own)
            yield pa.RecordBatch.from_arrays([whole, pa.array([trees], pa.list_(pa.binary()))], ["rows", "trees"])

    return stored(vectors.select(*kept, "__steps").mapInArrow(build, StructType([StructField("rows", ArrayType(others)), StructField("trees", ArrayType(BinaryType()))])))


def next_books(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """One round of k-means: each entry becomes the floored mean of the parts nearest to it."""
    width = books[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(books), len(books[0]), width + 1), np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for part, (blob, book) in enumerate(zip(trees, books)):
                    tree = pickle.loads(blob.as_py())
                    balls, owners, points, nearest = claimed(tree, book)
                    np.add.at(sums[part], owners, np.column_stack([tree.end - tree.start, tree.total])[balls])
                    np.add.at(sums[part], nearest, np.column_stack([np.ones(len(points), np.int64), tree.points[points]]))
        part, entry = np.nonzero(sums[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array([*sums[part, entry]], pa.list_(pa.int64()))], ["part", "entry", "sums"])

    found = blocks.select("trees").mapInArrow(add, "part bigint, entry bigint, sums array<bigint>")
    total = found.groupBy("part", "entry").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(width + 1)]).alias("sums"))
    books = [book.copy() for book in books]
    for part, entry, (n, *sums) in total.collect():  # at most one row per entry
        books[part][entry] = np.array(sums) // n
    return books


def compress(vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Replace each vector by ``code``, the hex numbers of its parts' entries, and ``error``; also return the codebooks.

    Components are taken as ``floor(1024 x)``.  ``parts`` equal parts have a codebook each, which
    starts as the parts of the vectors with the smallest ``key`` and is fitted in ``rounds``
    rounds.  Equal distances go to the entry with the lower number; entries without parts stay.
    ``error`` is the squared distance of a vector from its entries.

    Vectors that are null or hold a null or non-finite component have no row in the result, nor do
    vectors of another length than most.  That length must be a multiple of ``parts``.  Repeated keys and
    rows count each time; null keys come last.  An empty table gives an empty one without
    codebooks.  Other columns are kept, but for those called ``code`` or ``error``.
    """
    if entries > 256:
        raise ValueError("a part's code is one byte, so a codebook has at most 256 entries")
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.col(vector).isNotNull() & F.forall(vector, number))
    usable = usable.withColumn("__steps", F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS)))
    length = usable.agg(F.mode(F.size("__steps"), True)).first()[0] or 0
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    usable = usable.where(F.size("__steps") == length)
    kept = [c for c in vectors.columns if c not in {vector, "code", "error"}]
    codes = StructType([*[vectors.schema[c] for c in kept], StructField("code", StringType()), StructField("error", LongType())])
    first = [r[0] for r in usable.orderBy(F.col(key).asc_nulls_last(), "__steps").select("__steps").limit(entries).collect()]
    if not first or not length:
        return vectors.sparkSession.createDataFrame([], codes), []
    books = np.split(np.array(first, np.int64), parts, axis=1)
    blocks = ball_trees(usable, kept, parts)
    for _ in range(rounds):
        books = next_books(blocks, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, trees in zip(batch.column(0), batch.column(1)):
                rows = own.values
                entry, error = np.zeros((len(rows), parts), np.int64), np.zeros(len(rows), np.int64)
                for part, (blob, book) in enumerate(zip(trees, books)):
                    tree = pickle.loads(blob.as_py())
                    balls, owners, points, nearest = claimed(tree, book)
                    found = np.empty(len(rows), np.int64)
                    for a, b, owner in zip(tree.start[balls], tree.end[balls], owners):
                        found[a:b] = owner
                    found[points] = nearest
                    entry[tree.row, part] = found
                    error[tree.row] += ((tree.points - book[found]) ** 2).sum(axis=1)
                text = entry.astype(np.uint8).tobytes().hex()
                code = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(code, pa.string()), pa.array(error)], codes.names)

    return blocks.mapInArrow(encode, codes), books


def books_digest(books: list[np.ndarray]) -> str:
    """Digest of all components by part, entry and place."""
    return sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and squared error of every embedding, the error of all embeddings with its label, and the codebooks' digest."""
    codes, books = compress(read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding"), "vec_id", "embedding")
    codes = stored(codes)
    labels = small(codes.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error")))
    rows = codes.join(labels, F.col("label").eqNullSafe(F.col("__label")))
    return rows.select("vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
