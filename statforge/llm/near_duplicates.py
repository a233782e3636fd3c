"""Similarity join of documents on the Jaccard likeness of their word shingles.

Documents with the same shingles are one class from the start, so a text with
thousands of copies is compared once.  Class representatives that share a band of
MinHash values are candidates.  Their MinHash values are compared in steps; after
each, a pair is dropped if the posterior probability that its likeness reaches the
threshold has fallen below a tolerance.  Surviving pairs join up to families, and
within each family every pair is verified on the exact shingle sets.

Links are counted where they are found and never written out as pairs.  Large
buckets and families are cut into blocks, and each pair of blocks is a task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.llm.groups import components, forest, per_group
from statforge.llm.shingles import mixed, shingle_sets
from statforge.llm.tables import in_short_batches, saved
from statforge.session import read_table

THRESHOLD = 0.8
HASHES, BAND, STEP = 64, 4, 16
TOLERANCE = 1e-4
BLOCK = 1000


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> np.ndarray:
    """Equal MinHash values a pair needs after each step to stay in the race.

    With any likeness equally probable beforehand, m matches of n leave a
    Beta(m + 1, n - m + 1) posterior; its tail above ``threshold`` must be at
    least ``tolerance``.
    """
    x = (np.arange(20000) + 0.5) / 20000
    needed = []
    for n in range(STEP, HASHES + 1, STEP):
        density = [m * np.log(x) + (n - m) * np.log1p(-x) for m in range(n + 1)]
        tails = [np.exp(d - d.max())[x >= threshold].sum() / np.exp(d - d.max()).sum() for d in density]
        needed.append(next(m for m, tail in enumerate(tails) if tail >= tolerance))
    return np.array(needed)


def signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per text with words: key, a 128-bit hash of its shingle set (h1, h2) and its MinHash values."""
    random = np.random.default_rng(11)
    factor = random.integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
    shift = random.integers(0, 2**63, HASHES, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = batch.column(0).to_numpy(zero_copy_only=False), []
            for k, s in zip(keys, shingle_sets(batch.column(1))):
                if len(s):
                    values = (s[:, None] * factor + shift).min(axis=0) if len(s) < 4096 else np.array([(s * f + c).min() for f, c in zip(factor, shift)])
                    least = (values >> np.uint64(32)).astype(np.uint32)
                    rows.append((k, s.sum().astype(np.int64), np.bitwise_xor.reduce(mixed(s)).astype(np.int64), least.tobytes()))
            if rows:
                k, h1, h2, least = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(k, pa.int64()), pa.array(h1, pa.int64()), pa.array(h2, pa.int64()), pa.array(least, pa.binary())], ["key", "h1", "h2", "least"])

    return docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("key"), F.col(text)).mapInArrow(run, "key bigint, h1 bigint, h2 bigint, least binary")


def in_blocks(rows: DataFrame, group: str, member: str, block: int | None = None) -> DataFrame:
    """Deal the rows of each ``group`` to the pairs of its blocks (x <= y), for all pairs of rows to meet.

    A group of up to ``block`` rows (``BLOCK`` if not given) is one block.  In a larger one each row goes to
    as many pairs as there are blocks.  ``side`` tells the block that a row is from.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    n = F.ceil(F.col("__n") / (block or BLOCK)).cast("int")
    own = F.pmod(F.xxhash64(member), n).cast("int")
    dealt = rows.join(sizes, group).withColumn("side", own).withColumn("__other", F.explode(F.sequence(F.lit(0), n - 1)))
    return dealt.withColumn("x", F.least("side", "__other")).withColumn("y", F.greatest("side", "__other")).drop("__n", "__other")


def _candidate_families(reps: DataFrame) -> DataFrame:
    """Links that join representatives with surviving candidate pairs into families."""
    needed = least_matches()
    width = 4 * BAND
    bands = F.explode(F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)), lambda b: F.xxhash64(b, F.expr("least").substr(b * width + 1, F.lit(width)))))
    buckets = in_blocks(reps.select("rep", bands.alias("bucket")), "bucket", "rep").join(reps.select("rep", "least"), "rep")

    def survivors(table: pa.Table) -> pa.Table | None:
        reps = table.column("rep").to_numpy()
        values = np.frombuffer(b"".join(table.column("least").to_pylist()), np.uint32).reshape(len(reps), HASHES)

        def linked() -> Iterator[tuple[int, np.ndarray]]:
            for i in range(1, len(reps)):
                left, equal = np.arange(i), np.zeros(i, np.int64)
                for step, least in enumerate(needed):
                    part = slice(step * STEP, (step + 1) * STEP)
                    equal = equal + (values[left, part] == values[i, part]).sum(axis=1)
                    left, equal = left[equal >= least], equal[equal >= least]
                yield i, left

        root = forest(len(reps), linked())
        tied = root != np.arange(len(reps))
        return pa.table({"a": reps[tied], "b": reps[root[tied]]})

    return per_group(buckets.select("bucket", "x", "y", "rep", "least"), ["bucket", "x", "y"], survivors, "a bigint, b bigint").distinct()


def common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of all pairwise intersections; hashes that only one set holds are left out of the product."""
    if len(sets) == 2:
        n = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), n], [n, len(sets[1])]])
    lengths = [len(s) for s in sets]
    hashes, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), lengths)
    shared = np.cumsum(counts > 1) - 1
    use = counts[where] > 1
    row, column = row[use], shared[where[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int((counts > 1).sum()), columns):
        low, high = np.searchsorted(column, [start, start + columns])
        held = np.zeros((len(sets), columns), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        total += held @ held.T
    return total


def _verified(members: DataFrame, threshold: float) -> DataFrame:
    """Exact links within families: rows (a, b, null) join linked ones, rows (a, null, n) count a's linked documents."""
    def verify(table: pa.Table) -> pa.Table | None:
        reps, copies, side = (table.column(c).to_numpy() for c in ("rep", "copies", "side"))
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        common, sizes = common_counts(sets), np.array([len(s) for s in sets])
        alike = common >= threshold * (sizes[:, None] + sizes - common) - 1e-6
        np.fill_diagonal(alike, False)
        root = forest(len(reps), ((i, np.flatnonzero(alike[i, :i])) for i in range(1, len(reps))))
        tied = root != np.arange(len(reps))
        if table.column("x")[0].as_py() != table.column("y")[0].as_py():
            alike &= side[:, None] != side  # pairs within one block are counted where it meets itself
        n = alike @ copies
        some = n > 0
        return pa.table({
            "a": np.concatenate([reps[tied], reps[some]]),
            "b": pa.array([*reps[root[tied]].tolist(), *[None] * int(some.sum())], pa.int64()),
            "n": pa.array([*[None] * int(tied.sum()), *n[some].tolist()], pa.int64()),
        })

    blocks = in_blocks(members, "family", "rep").select("family", "x", "y", "side", "rep", "copies", "shingles")
    return per_group(blocks, ["family", "x", "y"], verify, "a bigint, b bigint, n bigint")


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document with words: its key, class_id and n_links.

    Two documents are linked if the Jaccard likeness of their distinct five-word
    shingles is at least ``threshold``; ``n_links`` counts a document's links to
    others, copies included.  ``class_id`` is the smallest key that can be reached
    by links.  Null and empty texts and texts without words are linked with nothing
    and are classes of their own.  A text of one to four words is linked with texts of the
    same words only.  Rows with a null key are left out.  Keys are whole numbers;
    a key on several rows counts as several documents of one name.  Candidates are
    pairs that share a band of MinHash values: a pair at the threshold is missed
    with a probability of 2 in 10,000, a likelier one less often.
    """
    docs = in_short_batches(docs).select(F.col(key).alias("key"), F.col(text).alias("text"))
    every = saved(signatures(docs, "key", "text"))
    classes = saved(every.groupBy("h1", "h2").agg(F.min("key").alias("rep"), F.count(F.lit(1)).alias("copies")))
    reps = saved(classes.join(every, ["h1", "h2"]).where("key = rep").select("rep", "copies", "least").dropDuplicates(["rep"]))
    families = components(_candidate_families(reps)).select(F.col("node").alias("rep"), F.col("component").alias("family"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                made = pa.array([s.tobytes() for s in shingle_sets(part.column(3))], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(2), made], ["rep", "family", "copies", "shingles"])

    texts = docs.where("key is not null").join(families.join(reps, "rep").select("rep", "family", "copies"), F.col("key") == F.col("rep"))
    members = texts.select("rep", "family", "copies", "text").mapInArrow(sets, "rep bigint, family bigint, copies bigint, shingles binary")
    found = saved(_verified(saved(members.dropDuplicates(["rep"])), threshold))
    labels = components(found.where("b is not null").select("a", "b"))
    counts = found.where("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    named = classes.join(labels, F.col("rep") == F.col("node"), "left").join(counts, F.col("rep") == F.col("a"), "left").select(
        "h1", "h2", F.coalesce("component", "rep").alias("class_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    with_words = every.select("key", "h1", "h2").join(named, ["h1", "h2"]).select("key", "class_id", "n_links")
    wordless = docs.where(F.col("key").isNotNull() & ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[\p{L}\p{N}]"))
    return with_words.union(wordless.select(F.col("key").cast("bigint"), F.col("key").cast("bigint"), F.lit(0).cast("bigint"))).withColumnRenamed("key", key)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: doc_id, class_id, n_links."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
