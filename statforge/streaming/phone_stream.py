"""Score phone lines as they arrive, with a classifier that was trained and stored before.

The stored model is a table of ten weights.  Every batch of lines gives two tables: the scored
lines, and the lines that do not fit with the reason.  Both are written once per batch, so a stop
at any moment neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.plans import phones
from statforge.sources.csv import write_table
from statforge.streaming.batches import read_batches, write_once

SCORED, REJECTED = "scored", "quarantine"
SCORED_SCHEMA = "line string, label int, probability double, predicted int"
REJECTED_SCHEMA = "line string, reason string"


def store_model(train_lines: DataFrame, path: str) -> None:
    """Train the logistic classifier on raw lines and store its weights as a table at a new path."""
    fit = phones.logistic_fit(train_lines)
    write_table(train_lines.sparkSession.createDataFrame([*zip(fit.terms, map(float, fit.coef))], "feature string, weight double"), path)


def score_lines(lines: DataFrame, model: dict[str, float]) -> DataFrame:
    """Every line with its label, the probability of a higher price class and the prediction; or with a ``reason``."""
    parsed = phones.parsed_lines(lines)
    score = sum((F.lit(weight) * F.col(feature) for feature, weight in model.items()), F.lit(0.0))
    return parsed.select(
        "line", phones.high_price().alias("label"), (1 / (1 + F.exp(-score))).alias("probability"),
        F.when(score > 0, 1).otherwise(0).alias("predicted"), F.col("_reason").alias("reason"),
    )


def score_stream(spark: SparkSession, lines_dir: str, model_path: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score all files of lines that have arrived since the last run; returns every line scored so far."""
    model = {r["feature"]: r["weight"] for r in spark.read.parquet(model_path).collect()}

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = score_lines(batch, model)
        write_once(out_dir, batch_id, {
            SCORED: scored.where("reason is null").drop("reason"),
            REJECTED: scored.where("reason is not null").select("line", "reason"),
        })

    stream = spark.readStream.schema("line string")
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    query = stream.parquet(lines_dir).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_batches(spark, out_dir, SCORED, [SCORED, REJECTED], SCORED_SCHEMA)


def rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines set aside so far, each with its reason."""
    return read_batches(spark, out_dir, REJECTED, [SCORED, REJECTED], REJECTED_SCHEMA)
