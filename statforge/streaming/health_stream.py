"""Survey deliveries arriving as files: a current table and running monthly counts.

Both jobs read a folder of parquet files as a stream with a fixed schema and
keep their progress in a checkpoint folder, so a stopped job resumes with the
files it has not yet committed and never applies a file twice.

* :func:`ingest_deliveries` merges every micro-batch into the versioned
  current table (latest ``loaded_at`` per respondent).  Merging a batch twice
  gives an equal table, so a batch replayed after a failure changes nothing, and
  the table may have been filled by other streams or jobs before.
* :func:`monthly_counts` keeps two stateful streaming aggregations: distinct
  deliveries per interview month (with the late ones counted), and distinct
  respondents per month.  Deduplication state lives in Spark's state store;
  no delivery is dropped for being late, and every month keeps its counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.operators.upsert import merge_latest, next_version, read_current
from statforge.plans.health import COLUMNS, KEY, ORDER, SCHEMA_DDL

LATE_DAYS = 30


def delivery_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMA_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def ingest_deliveries(
    spark: SparkSession, source_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every available delivery file into the current table; return that table."""
    stream = delivery_stream(spark, source_dir, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, table, batch.select(*COLUMNS), KEY, ORDER)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    cur = read_current(spark, table)
    return cur.select(*COLUMNS) if cur is not None else spark.createDataFrame([], SCHEMA_DDL)


def _month(col: str = "interview_date"):
    return F.trunc(F.col(col), "month")


def _late():
    limit = F.date_add(F.col("interview_date"), LATE_DAYS).cast("timestamp_ntz")
    return F.when(F.col("loaded_at") > limit, F.lit(1)).otherwise(F.lit(0))


def _write_versions(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        # Every batch holds the complete counts, so the newest version is the whole result.
        batch.write.parquet(f"{path}/version={next_version(batch.sparkSession, path)}")

    return sink


def monthly_counts(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Deliveries, respondents and late deliveries per interview month, over all files so far."""
    stream = delivery_stream(spark, source_dir, max_files_per_trigger).select(
        "respondent_id", "loaded_at", "interview_date"
    )
    deliveries = (
        stream.dropDuplicates(["respondent_id", "loaded_at"])
        .groupBy(_month().alias("month"))
        .agg(F.count(F.lit(1)).alias("n_deliveries"), F.sum(_late()).cast("long").alias("n_late"))
    )
    respondents = (
        stream.select(_month().alias("month"), "respondent_id")
        .dropDuplicates(["month", "respondent_id"])
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("n_respondents"))
    )
    for name, agg in (("deliveries", deliveries), ("respondents", respondents)):
        q = (
            agg.writeStream.outputMode("complete")
            .foreachBatch(_write_versions(f"{out_dir}/{name}"))
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
    d = read_current(spark, f"{out_dir}/deliveries")
    r = read_current(spark, f"{out_dir}/respondents")
    if d is None or r is None:
        return spark.createDataFrame([], "month date, n_deliveries bigint, n_respondents bigint, n_late bigint")
    return d.join(r, "month", "full").select(
        "month",
        F.coalesce("n_deliveries", F.lit(0)).cast("long").alias("n_deliveries"),
        F.coalesce("n_respondents", F.lit(0)).cast("long").alias("n_respondents"),
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
    )
