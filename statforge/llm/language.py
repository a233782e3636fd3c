"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
into one vector: the first two are rotated by their distance from the end, and
all three are multiplied.  A text's vector is the sum over its trigrams, a
language's prototype the sum over its training texts.  The predicted language
is the one whose prototype has the largest cosine with the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from statforge.llm.tables import in_short_batches
from statforge.session import read_table

DIMENSIONS = 512
# Training texts per language, about: they are drawn by a hash of their text.
SAMPLE_PER_LANGUAGE = 2000
UNKNOWN = "und"
# Texts and trigrams that are turned into vectors at once.
CHUNK = 64


class Encoder:
    """Turns texts into vectors; keeps the vectors of the letters it has seen."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7):
        self.dimensions, self.seed = dimensions, seed
        self.slot = np.zeros(0x110000, np.int32)
        self.letters = np.zeros((1, dimensions), np.int8)

    def _slots(self, points: np.ndarray) -> np.ndarray:
        slots = self.slot[points]
        new = np.unique(points[slots == 0])
        if len(new):
            made = [np.random.default_rng([self.seed, int(p)]).integers(0, 2, self.dimensions, np.int8) * 2 - 1 for p in new]
            self.slot[new] = np.arange(len(self.letters), len(self.letters) + len(new))
            self.letters = np.vstack([self.letters, np.array(made, np.int8)])
            slots = self.slot[points]
        return slots

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """One row per text; zeros for null and for a text without letters."""
        low = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\P{L}+", " ")
        out = np.zeros((len(low), self.dimensions), np.float32)
        for start in range(0, len(low), CHUNK):
            part = [f" {t.strip()} " if t.strip() else "" for t in low.slice(start, CHUNK).to_pylist()]
            self._add(part, out[start : start + CHUNK])
        return out

    def _add(self, texts: list[str], out: np.ndarray) -> None:
        lengths = np.array([len(t) for t in texts])
        slots = self._slots(np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)).astype(np.int64)
        if len(slots) < 3:
            return
        row = np.repeat(np.arange(len(texts)), lengths)
        n = len(self.letters)
        code = (slots[:-2] * n + slots[1:-1]) * n + slots[2:]
        inside = row[:-2] == row[2:]
        codes, where = np.unique(code[inside], return_inverse=True)
        a, b, c = codes // n // n, codes // n % n, codes % n
        counts = np.bincount(row[:-2][inside] * len(codes) + where, minlength=len(texts) * len(codes)).reshape(len(texts), -1)
        first, second = np.roll(self.letters, 2, axis=1), np.roll(self.letters, 1, axis=1)
        for i in range(0, len(codes), 16384):
            j = slice(i, i + 16384)
            bound = first[a[j]] * second[b[j]] * self.letters[c[j]]
            out += counts[:, j].astype(np.float32) @ bound.astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def language_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Learn one prototype per language from about ``per_language`` texts each.

    The texts are drawn by a hash of their content, so the draw is the same for
    every run and layout.  Rows with a null text or language are left out.
    """
    known = in_short_batches(labelled).where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    rates = known.groupBy("lang").count().select("lang", F.least(F.lit(1.0), per_language / F.col("count")).alias("rate"))
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(2.0**53)
    sample = known.join(F.broadcast(rates), "lang").where(draw < F.col("rate"))

    def bundle(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(DIMENSIONS)
        encoder = Encoder()
        for i in range(0, len(table), 4 * CHUNK):
            total += _unit(encoder.vectors(pa.array(table["text"].iloc[i : i + 4 * CHUNK], pa.string()))).sum(axis=0)
        return pd.DataFrame({"lang": [key[0]], "vector": [total]})

    found = sample.groupBy("lang").applyInPandas(bundle, "lang string, vector array<double>").collect()
    return {r["lang"]: np.array(r["vector"]) for r in sorted(found, key=lambda r: r["lang"])}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct ``into`` (lang_pred, score) to every row of ``docs``.

    ``score`` is the cosine with the predicted language's prototype, from 0 to 1.
    A null text, one without letters and any text while no language is known get
    ``und`` with score 0.  Of equally near languages the first by name wins.
    Texts are read whole.  A column that is called as ``into`` is replaced.
    """
    names = [UNKNOWN, *prototypes]
    known = _unit(np.array([*prototypes.values()]).reshape(len(prototypes), DIMENSIONS)).T.astype(np.float32)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder()
        for texts in batches:
            vectors = encoder.vectors(pa.array(texts, pa.string()))
            empty = ~vectors.any(axis=1)
            near = np.hstack([np.full((len(texts), 1), -2, np.float32), _unit(vectors) @ known])
            best = np.where(empty, 0, near.argmax(axis=1))
            score = np.where(best == 0, 0.0, np.clip(near[np.arange(len(texts)), best], 0, 1))
            yield pd.DataFrame({"lang_pred": [names[i] for i in best], "score": score.astype(float)})

    kind = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return in_short_batches(docs).withColumn(into, F.pandas_udf(predict, kind)(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score.

    One document in five, by a checksum of its number, is held out of training
    and shows how well the prediction does on unseen texts.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    prototypes = language_prototypes(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), prototypes).select("doc_id", held_out.alias("held_out"), "language.*")
