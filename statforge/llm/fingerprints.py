"""Fingerprints of documents: threshold-scaled sketches of their word shingles.

A sketch keeps every five-word shingle hash that lies below a fixed share of
the hash range.  Its length follows the text's, so sketches of very unequal
documents can be compared and merged by union, and the share of common
hashes estimates the resemblance or containment of the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statforge.llm.tables import let, saved, small
from statforge.session import read_table

SHINGLE = 5
KEEP_ONE_IN = 8


def words(text: Column) -> Column:
    """Lower-case words of a text: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def sketch(text: Column, shingle: int = SHINGLE, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """Sorted shingle hashes of ``text`` below one ``keep_one_in``-th of the hash range.

    A text of fewer words than a shingle has one shingle, all of its words.  If no
    hash is low enough, the smallest stands in, so that short texts can still be
    told apart.  A null text and one without words have an empty sketch.
    """
    low = F.lit(2**64 // keep_one_in - 2**63)

    def hashes(ids: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(ids) - (shingle - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(ids, i, shingle)))

    def kept(every: Column) -> Column:
        return let(F.filter(every, lambda h: h < low), lambda few: F.when(F.size(few) > 0, few).otherwise(F.array(F.array_min(every))))

    ids = F.transform(words(F.coalesce(text, F.lit(""))), lambda w: F.xxhash64(w))
    found = let(ids, lambda x: F.when(F.size(x) > 0, let(hashes(x), kept)))
    return F.array_sort(F.array_distinct(F.coalesce(found, F.array().cast("array<bigint>"))))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness, from 0 to 1, of the texts behind two sketches; two empty ones are alike."""
    common = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - common
    return F.when(union == 0, 1.0).otherwise(common / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the text behind sketch ``a`` that the one behind ``b`` holds too."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(hashes: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ",")


def followers(ids: DataFrame, key: str) -> DataFrame:
    """Add ``next_key``, the next larger ``key`` of the table; after the last comes the first.

    Keys are dealt out in ranges and looked up within each; the range's last key
    takes the first of the next range, from a table with one row per range.
    """
    dealt = saved(ids.repartitionByRange(key).withColumn("__range", F.spark_partition_id()))
    firsts = dealt.groupBy("__range").agg(F.min(key).alias("__first"))
    order = Window.orderBy("__range")
    after = small(firsts.select("__range", F.coalesce(F.lead("__first").over(order), F.min("__first").over(Window.partitionBy())).alias("__after")))
    within = F.lead(key).over(Window.partitionBy("__range").orderBy(key))
    return dealt.withColumn("next_key", within).join(after, "__range").withColumn("next_key", F.coalesce("next_key", "__after")).drop("__range", "__after")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, of an edited copy, and their likeness.

    The edited copy has its last quarter replaced by the start of the next
    document.  It shows how far an edit moves a fingerprint; the likeness to the
    next document itself shows what unrelated texts reach.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").where("doc_id is not null").select("doc_id", text.alias("text"), sketch(text).alias("hashes"))
    ids = read_table(spark, data_dir, "documents").where("doc_id is not null").select("doc_id", F.length(text).cast("long").alias("n_chars"))
    links = followers(ids, "doc_id").select(F.col("next_key").alias("doc_id"), F.col("doc_id").alias("previous"), "n_chars")
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    heads = docs.join(links, "doc_id").select(
        F.col("previous").alias("doc_id"), "n_chars", F.substring("text", F.lit(1), cut).alias("head"), F.col("hashes").alias("next_hashes")
    )
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")), "head")
    both = docs.join(heads, "doc_id").withColumn("edited", edited)
    out = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "hashes", "next_hashes", sketch(F.col("edited")).alias("edited_hashes"))
    return out.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("hashes")).alias("fingerprint"), as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        resemblance(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"), resemblance(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )
