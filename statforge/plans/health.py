"""Health survey: the current per-respondent table and the arthritis studies built on it.

Table ``health_survey``: one row per delivered interview record.  Rows equal
in (respondent_id, loaded_at) are copies of one delivery; a later delivery
of a respondent corrects the earlier one.  Current records are the latest
delivery of each respondent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.operators.joins import join_per_key
from statforge.operators.sampling import allocate_proportional, smallest_per_stratum
from statforge.operators.upsert import latest_per_key, merge_latest, read_current
from statforge.functions.keyed import keyed_uniform
from statforge.session import checkpoint_dir, read_table, scratch_path

DEFAULT_SEED = 42
SAMPLE_SIZE = 10_000
# 97.5% quantile of the standard normal distribution.
NORMAL_95 = 1.959964
KEY = ["respondent_id"]
ORDER = "loaded_at"
COLUMNS = [
    "respondent_id", "state_code", "survey_year", "interview_date", "loaded_at", "sex", "age_group",
    "general_health", "income_group", "education", "exercise", "smoker", "depression", "diabetes",
    "bmi_category", "height_cm", "weight_kg", "weight_lb", "phone_type", "arthritis",
]
SCHEMA_DDL = (
    "respondent_id BIGINT, state_code INT, survey_year INT, interview_date DATE, loaded_at TIMESTAMP_NTZ, "
    "sex STRING, age_group STRING, general_health INT, income_group INT, education INT, exercise STRING, "
    "smoker STRING, depression STRING, diabetes STRING, bmi_category STRING, height_cm DOUBLE, "
    "weight_kg DOUBLE, weight_lb DOUBLE, phone_type STRING, arthritis INT"
)


def current_records(deliveries: DataFrame, columns=None) -> DataFrame:
    """The latest delivery of every respondent, all columns (or the ones named) unchanged.

    Rows equal in (respondent_id, loaded_at) are copies, so carrying only the
    needed columns through the reduction picks the same delivery and lets
    the scan read only those columns.
    """
    cols = list(COLUMNS) if columns is None else [c for c in COLUMNS if c in set(columns) | {*KEY, ORDER}]
    return latest_per_key(deliveries.select(*cols), KEY, ORDER).select(*cols)


def current(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return current_records(read_table(spark, data_dir, "health_survey"), columns)


def health_survey_latest_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge every delivery into the current table (a new version) and return that table."""
    path = table or scratch_path(spark, "health_current")
    deliveries = read_table(spark, data_dir, "health_survey").select(*COLUMNS)
    merge_latest(spark, path, deliveries, KEY, ORDER)
    return read_current(spark, path).select(*COLUMNS)


def health_survey_state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents, arthritis rate, mean weight and exercise share per state."""
    cur = current(spark, data_dir, ["state_code", "arthritis", "weight_kg", "exercise"])
    return cur.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n_respondents"),
        F.avg(F.col("arthritis").cast("double")).alias("arthritis_rate"),
        F.avg("weight_kg").alias("mean_weight_kg"),
        F.avg(F.when(F.col("exercise") == "Yes", F.lit(1.0)).otherwise(F.lit(0.0))).alias("exercise_yes_share"),
    )


def health_survey_state_stratified_sample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """10,000 current respondents, allocated to states in proportion to size, without replacement."""
    cur = current(spark, data_dir, ["state_code"]).select("respondent_id", "state_code")
    counts = cur.groupBy("state_code").agg(F.count(F.lit(1)).alias("n_units"))
    alloc = allocate_proportional(counts, "state_code", "n_units", SAMPLE_SIZE)
    work = cur.withColumn("_sf_u", keyed_uniform(seed, "state_sample", "respondent_id"))
    chosen = smallest_per_stratum(work, "state_code", alloc, "_sf_u", ["respondent_id"])
    probs = alloc.select("state_code", (F.col("allocation") / F.col("n_units")).alias("inclusion_prob"))
    return join_per_key(chosen.select("respondent_id", "state_code"), probs, ["state_code"]).select(
        "respondent_id", "state_code", "inclusion_prob"
    )


def health_survey_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate weight quartiles per state, rank error far below 1% of n."""
    cur = current(spark, data_dir, ["state_code", "weight_kg"]).where(F.col("weight_kg").isNotNull())
    q = F.percentile_approx("weight_kg", [0.25, 0.5, 0.75], 10000)
    agg = cur.groupBy("state_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "state_code", "n", F.get("_q", 0).alias("q1"), F.get("_q", 1).alias("median"), F.get("_q", 2).alias("q3")
    )


def health_survey_approx_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and approximate distinct respondents per state over all deliveries."""
    df = read_table(spark, data_dir, "health_survey")
    return df.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.approx_count_distinct("respondent_id", 0.01).alias("approx_respondents"),
    )


def health_survey_weighted_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-weighted arthritis prevalence per state, with design-based standard errors and 95% limits.

    Current records count with the weight of their respondent; those without a weight
    above 0 are left out.  The variance is that of the sampling units' linearised
    totals within their strata; a stratum with a single unit adds nothing.
    """
    cur = current(spark, data_dir, ["state_code", "arthritis"])
    weights = read_table(spark, data_dir, "health_survey_weights").where("final_weight > 0").dropDuplicates(KEY)
    w = F.col("final_weight")
    units = cur.join(weights, KEY).groupBy("state_code", "stratum", "psu").agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("w"), F.sum(w * F.col("arthritis")).alias("wy")
    )
    # Both the totals and the deviations from them need the units, which are far fewer than the records.
    checkpoint_dir(spark)
    units = units.checkpoint()
    states = units.groupBy("state_code").agg(
        F.sum("n").alias("n_records"), F.sum("w").alias("population"), (F.sum("wy") / F.sum("w")).alias("prevalence")
    )
    z = (F.col("wy") - F.col("prevalence") * F.col("w")) / F.col("population")
    m = F.count(F.lit(1))
    strata = join_per_key(units, states, ["state_code"]).groupBy("state_code", "stratum").agg(
        F.when(m > 1, m * F.var_samp(z)).otherwise(F.lit(0.0)).alias("variance")
    )
    errors = strata.groupBy("state_code").agg(F.sqrt(F.sum("variance")).alias("std_error"))
    half = F.lit(NORMAL_95) * F.col("std_error")
    return states.join(errors, "state_code").select(
        "state_code", "n_records", "population", "prevalence", "std_error",
        (F.col("prevalence") - half).alias("ci_low"), (F.col("prevalence") + half).alias("ci_high"),
    )
