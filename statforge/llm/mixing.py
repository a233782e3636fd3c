"""Mix document sources to target weights.

A mix takes words from every source until the source's target is met.
Targets share out a multiple of all words by source weight, but no source is
repeated more often than a stated number of times; what a capped source
cannot take goes to the others.  Within a source, whole epochs come first.
The remaining part of the target is filled by weighted sampling without
replacement: each document draws an exponential key with its quality weight
as the rate (Efraimidis and Spirakis), and documents are taken in key order
while their running sum of words fits.

The running sum never sorts a source.  Keys fall into 4,096 equal cells; cell
sums show in which cell the target is reached, that cell is cut into 4,096
again, and only what lies in the final cell (one document in 17 million) is
ordered.  A source of any size therefore costs a few map-side aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statforge.llm.tables import saved, small
from statforge.session import read_table

CELLS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, as runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Quality weight from 0.1 to 1: the share of letters among all characters but white space."""
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    visible = F.length(F.regexp_replace(text, r"\s+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.try_divide(letters, visible), F.lit(0.1)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size), one row per source.

    Sources in code point order, null last, take the ``weights`` in turn.  They
    share ``total`` times all words; a target above ``most`` times its source's
    size is cut to that, and the excess is shared out again by weight until no
    target is above.  Ordered by size per weight, the cut sources come first,
    so two running sums give the final share at once.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1))
    ranked = ranked.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    ranked = (
        ranked.withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total)))
        .withColumn("share", (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("cut", F.col("limit") <= F.col("share") * F.col("weight"))
    )
    # The first source that is not cut has the largest of these shares, the one that holds for all others.
    rest = F.when(~F.col("cut"), F.col("share"))
    return ranked.withColumn("final_share", F.max(rest).over(everything)).select(
        "source", "source_size",
        F.when(F.col("cut"), F.col("limit")).otherwise(F.col("final_share") * F.col("weight")).alias("target"),
    )


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """The key up to which each source's documents fill what whole epochs leave of its target.

    ``below`` and ``upto``: a document is taken if its key is under ``below`` or at most ``upto``.
    """
    size = F.col("source_size")
    epochs = F.coalesce(F.floor(F.try_divide(F.col("target"), size)), F.lit(0))
    cell = targets.select(
        F.struct("source").alias("of"), "source_size", "target", epochs.alias("epochs"),
        (F.col("target") - epochs * size).alias("rest"), F.lit(0.0).alias("low"), F.lit(1.0).alias("width"), F.lit(0).cast("long").alias("sum_before"),
    )
    for _ in range(2):
        cell = small(cell)
        inside = rows.join(cell, "of").where((F.col("key") >= F.col("low")) & (F.col("key") < F.col("low") + F.col("width")))
        sums = inside.groupBy("of", F.floor((F.col("key") - F.col("low")) / F.col("width") * CELLS).alias("cell")).agg(F.sum("size").alias("cell_sum"))
        running = F.sum("cell_sum").over(Window.partitionBy("of").orderBy("cell"))
        reached = (
            sums.withColumn("upto_cell", running).join(cell, "of")
            .where(F.col("sum_before") + F.col("upto_cell") >= F.col("rest"))
            .groupBy("of").agg(F.min(F.struct("cell", (F.col("upto_cell") - F.col("cell_sum")).alias("sum"))).alias("first"))
        )
        cell = cell.join(reached, "of", "left").select(
            "of", "source_size", "target", "epochs", "rest",
            (F.col("low") + F.coalesce(F.col("first.cell"), F.lit(CELLS)) * F.col("width") / CELLS).alias("low"),
            (F.col("width") / CELLS).alias("width"),
            (F.col("sum_before") + F.coalesce(F.col("first.sum"), F.lit(0))).alias("sum_before"),
        )
    cell = small(cell)
    last = rows.join(cell, "of").where((F.col("key") >= F.col("low")) & (F.col("key") < F.col("low") + F.col("width")))
    order = Window.partitionBy("of").orderBy("key", "size")
    fits = F.col("sum_before") + F.sum("size").over(order) - F.col("size") / 2 <= F.col("rest")
    upto = last.withColumn("fits", fits).groupBy("of").agg(F.max(F.when(F.col("fits"), F.col("key"))).alias("upto"))
    return small(cell.join(upto, "of", "left").select(F.col("of.source").alias("__source"), "source_size", "target", "epochs", F.col("low").alias("below"), "upto"))


def mix(
    docs: DataFrame,
    size: Column,
    quality: Column,
    key: str = "doc_id",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    total: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    into: str = "mix",
) -> DataFrame:
    """Add the struct ``into`` (size, source_size, target, taken) to every row of ``docs``.

    ``taken`` is the number of words that the mix takes from the document, with
    repeats: 0, its size, or a multiple of it.  A source's sum of ``taken`` misses
    its target by half a document at most.  The draw depends on ``seed`` and the
    key alone.  Rows that share a key share its draw.  Null sources form a source
    of their own, a null key is a key like others, a null or unusable quality
    counts as 0.1, and texts without words take part with size 0.  An empty table
    gives an empty table; a column that is called as ``into`` is replaced.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.coalesce(F.col(key).cast("string"), F.lit("null"))), 11) + F.lit(0.5)) / F.lit(2.0**53)
    weight = F.greatest(F.lit(0.01), F.coalesce(F.nanvl(quality, F.lit(0.1)), F.lit(0.1)))
    # The exponential key -ln(u) / weight, brought to the range from 0 to 1 without a change of order.  Keys of low
    # weights are large; this form keeps them apart.
    exponential = -F.log(uniform) / weight
    draw = exponential / (1 + exponential)
    rows = saved(docs.select(F.struct(F.col(source).alias("source")).alias("of"), size.alias("size"), draw.alias("key")))
    sizes = rows.groupBy("of").agg(F.sum("size").alias("source_size")).select("of.source", "source_size")
    plan = _thresholds(rows, small(source_targets(sizes, weights, total, most)))
    joined = docs.withColumns({"__size": size, "__draw": draw}).join(plan, F.col(source).eqNullSafe(F.col("__source")))
    part = (F.col("__draw") < plan["below"]) | F.coalesce(F.col("__draw") <= plan["upto"], F.lit(False))
    taken = F.col("__size") * (plan["epochs"] + part.cast("int"))
    result = F.struct(F.col("__size").alias("size"), plan["source_size"], plan["target"], taken.cast("long").alias("taken"))
    return joined.select(*[docs[c] for c in docs.columns if c != into], result.alias(into))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix over all documents takes from each: doc_id, size, source_size, target, taken."""
    text = F.col("text")
    docs = saved(read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(text).alias("n_words"), letter_share(text).alias("quality")))
    return mix(docs, F.col("n_words"), F.col("quality")).select("doc_id", "mix.*")
