"""Prepare a table of documents for training: clean, deduplicate, mix and encode it.

``STAGES`` lists the steps in order.  Each takes the session, the documents that its
predecessor kept and the folder of all tables, and returns a table that is stored
before the next step reads it.  All but the last return the columns of documents.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.llm import language, mixing, near_duplicates, personal_data, tokens
from statforge.llm.byte_bpe import default_file
from statforge.session import checkpoint_dir, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a known language, and name the language where it was missing.

    Texts without letters go, as they have no language.  Without any labelled text
    no language is known, and missing ones stay missing.
    """
    prototypes = language.language_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, prototypes, into="__language")
    kept = found.where(F.col("__language.lang_pred") != language.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "__language.lang_pred")).drop("__language")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest number of each group of near duplicates.

    Of several rows with one number one stays; documents without a number go.
    """
    first = near_duplicates.near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format; every document stays."""
    hidden = personal_data.hide_personal_data(docs, personal_data.session_key(spark), into="__hidden_values").drop("__hidden_values")
    return hidden.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their targets."""
    text = F.col("text")
    mixed = mixing.mix(docs, mixing.word_count(text), mixing.letter_share(text), into="__mix")
    copies = F.coalesce(F.try_divide("__mix.taken", "__mix.size"), F.lit(0)).cast("int")
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies))).select(docs.columns)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (little-endian 32-bit integers), their number, and the text they decode to."""
    model = Path(default_file()).read_text(encoding="utf-8")
    ids = tokens.encode(docs.select("doc_id", "source", "lang", "text"), model)
    return tokens.decode(ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("bigint")), model)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token encoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, each on the stored result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
