"""Stroke study: cleaning, description and logistic-regression inference.

Table ``stroke_patients``: one row per patient record; rows equal in ``id``
are exact copies and count each time.  ``bmi`` is text ('N/A' or a number).
Analysis rows are those whose trimmed ``bmi`` is a finite number and whose
glucose level is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.functions.keyed import keyed_uniform
from statforge.functions.scalar import indicator, recode, to_numeric
from statforge.operators import describe, inference, metrics
from statforge.operators.ordering import row_index
from statforge.operators.sampling import index_copies, sample_exact
from statforge.session import checkpoint_dir, read_table
from statforge.sources.csv import read_csv_inferred, write_csv, write_table

DEFAULT_SEED = 42
SAMPLE_SIZE = 1000
FOLDS = 10
# Readable labels of the work types; any other value counts as private work.
WORK_LABELS = {
    "children": "Children",
    "Govt_job": "Govt Job",
    "Self-employed": "Self Employed",
    "Never_worked": "Never Worked",
}
# Terms of the inference model, in report order.
TERMS = ["intercept", "bmi", "avg_glucose_level", "work_type_private", "residence_urban"]
STROKE_TYPES = {
    "id": "bigint", "gender": "string", "age": "double", "hypertension": "int", "heart_disease": "int",
    "ever_married": "string", "work_type": "string", "Residence_type": "string",
    "avg_glucose_level": "double", "bmi": "double", "smoking_status": "string", "stroke": "int",
}


def with_numeric(df: DataFrame) -> DataFrame:
    return df.withColumn("bmi_n", to_numeric("bmi")).withColumn(
        "glucose", F.col("avg_glucose_level").cast("double")
    )


def analysis_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a numeric BMI and a known glucose level; ``bmi_n`` holds the number."""
    df = with_numeric(read_table(spark, data_dir, "stroke_patients"))
    return df.where(F.col("bmi_n").isNotNull() & F.col("glucose").isNotNull())


def stroke_bmi_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI text and glucose as numbers, with an analysis-row flag; no row dropped."""
    df = with_numeric(read_table(spark, data_dir, "stroke_patients"))
    return df.select(
        "id", "bmi_n", "glucose", (F.col("bmi_n").isNotNull() & F.col("glucose").isNotNull()).alias("is_analysis")
    )


def stroke_residence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis patients per residence type, compared exactly, with shares."""
    return describe.frequency_table(analysis_rows(spark, data_dir), "Residence_type")


def stroke_work_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis patients under the detailed and the Private / Non-Private work coding."""
    df = analysis_rows(spark, data_dir)
    detailed = recode("work_type", WORK_LABELS, default="Private")
    collapsed = F.when(detailed.isNull(), F.lit(None)).when(detailed == "Private", "Private").otherwise(
        "Non-Private"
    )
    long = df.select(
        F.explode(
            F.array(
                F.struct(F.lit("detailed").alias("coding"), detailed.alias("label")),
                F.struct(F.lit("collapsed").alias("coding"), collapsed.alias("label")),
            )
        ).alias("c")
    ).select("c.*")
    return describe.frequency_table(long, "label", by=["coding"]).select("coding", "label", "n", "share")


def stroke_glucose_bmi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of BMI and glucose over analysis patients."""
    df = analysis_rows(spark, data_dir)
    return df.agg(F.count(F.lit(1)).alias("n"), describe.pearson("bmi_n", "glucose").alias("r"))


def _measures(df: DataFrame) -> DataFrame:
    return df.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("avg_glucose_level").alias("measure"), F.col("glucose").alias("value")),
                F.struct(F.lit("bmi").alias("measure"), F.col("bmi_n").alias("value")),
            )
        ).alias("m"),
    ).select("id", "m.*")


def stroke_glucose_bmi_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey-hinge box statistics of glucose and BMI."""
    return describe.box_stats(_measures(analysis_rows(spark, data_dir)), "value", ["measure"], method="hinges")


def stroke_glucose_bmi_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis rows beyond the glucose or BMI whiskers."""
    long = _measures(analysis_rows(spark, data_dir))
    return describe.box_outliers(long, "value", ["measure"], method="hinges").select("measure", "id", "value", "side")


def stroke_glucose_bmi_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts on a grid of 5 BMI units by 20 glucose units."""
    df = analysis_rows(spark, data_dir)
    return describe.scatter_grid(df, "bmi_n", "glucose", 5.0, 20.0, names=("bmi_low", "glucose_low"))


def model_features() -> dict:
    private = F.when(F.col("work_type").isin(list(WORK_LABELS)), F.lit(0.0)).otherwise(F.lit(1.0))
    return {
        "bmi": F.col("bmi_n"),
        "avg_glucose_level": F.col("glucose"),
        "work_type_private": private,
        "residence_urban": indicator("Residence_type", "Urban").cast("double"),
    }


def fit_stroke_model(spark: SparkSession, data_dir: str) -> inference.LogisticFit:
    """Unpenalised logistic regression of stroke on the four predictors."""
    return inference.logistic_newton(analysis_rows(spark, data_dir), "stroke", model_features())


def stroke_inference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, standard errors, Wald z, p-values and odds ratios."""
    return inference.coefficient_table(spark, fit_stroke_model(spark, data_dir))


def stroke_coefficient_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariance of the coefficients, inverse(X'WX), in long form."""
    return inference.covariance_long(spark, fit_stroke_model(spark, data_dir))


def stroke_global_wald_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint Wald test of the four predictor coefficients."""
    return inference.wald_test(spark, fit_stroke_model(spark, data_dir), TERMS[1:])


def stroke_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted stroke probability of every analysis row."""
    fit = fit_stroke_model(spark, data_dir)
    return analysis_rows(spark, data_dir).select("id", "stroke", fit.probability().alias("probability"))


def stroke_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the fitted probabilities."""
    return metrics.roc_curve(stroke_logistic_predictions(spark, data_dir), "stroke", "probability")


def stroke_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the fitted probabilities."""
    return metrics.roc_auc(stroke_logistic_predictions(spark, data_dir), "stroke", "probability")


def clean_sample(df: DataFrame, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly min(n, clean rows) rows with a numeric BMI, drawn without replacement."""
    clean = df.where(to_numeric("bmi").isNotNull())
    numbered = index_copies(clean, out="_copy")
    return sample_exact(numbered, n, ["id", "_copy"], seed, salt="stroke_sample").drop("_copy")


def export_sample(df: DataFrame, out_path: str, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Draw the clean sample and write it as CSV with a header and id row names."""
    # the sample is a pure function of the seed and the rows, so the rows
    # returned are the rows written
    sample = clean_sample(df, n, seed)
    write_csv(sample, out_path, header=True, row_names="id", single_file=True)
    return sample


def stroke_sample_export(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Sample 1,000 clean patients and save them as CSV (under the shared scratch folder by default)."""
    from statforge.session import scratch_path

    path = out_path or scratch_path(spark, "stroke_sample_csv")
    return export_sample(read_table(spark, data_dir, "stroke_patients"), path)


def ingest_patients_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read patients from CSV with a header ('N/A' and empty as null), store as a table."""
    df = read_csv_inferred(spark, csv_path, null_value="N/A", types=STROKE_TYPES)
    return write_table(df.select(*STROKE_TYPES), out_path)


def sample_analysis_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Analysis rows of the seeded 1,000-patient clean sample."""
    sample = clean_sample(read_table(spark, data_dir, "stroke_patients"), SAMPLE_SIZE, seed)
    return with_numeric(sample).where(F.col("bmi_n").isNotNull() & F.col("glucose").isNotNull())


def stroke_sample_inference_report(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The inference report of the same model fitted on the 1,000-patient sample only.

    This is the study's original design: a small random sample, fitted and
    judged in-sample.  Comparing it with the full-table report shows how far
    a 1,000-row sample moves the estimates.
    """
    fit = inference.logistic_newton(sample_analysis_rows(spark, data_dir, seed), "stroke", model_features())
    return inference.coefficient_table(spark, fit)


def stroke_sample_roc_auc(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """In-sample AUC of the sample-fitted model, as the study reports it."""
    rows = sample_analysis_rows(spark, data_dir, seed)
    fit = inference.logistic_newton(rows, "stroke", model_features())
    return metrics.roc_auc(rows.select("stroke", fit.probability().alias("probability")), "stroke", "probability")


def patient_folds(rows: DataFrame, folds: int = FOLDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold``, 1 to ``folds``: a random fold for each distinct id, as equal in size as can be."""
    ids = rows.select("id").distinct().withColumn("_u", keyed_uniform(seed, "stroke_folds", "id"))
    placed = row_index(ids, ["_u", "id"], out="_place")
    return rows.join(placed.select("id", (F.pmod(F.col("_place") - 1, F.lit(folds)) + 1).cast("int").alias("fold")), "id")


def stroke_cross_validation(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten-fold cross-validation: AUC and log loss of the stroke model on patients it was not fitted on."""
    checkpoint_dir(spark)
    rows = patient_folds(analysis_rows(spark, data_dir), FOLDS, seed).checkpoint()
    beta = inference.logistic_without_folds(rows, "stroke", model_features(), "fold", FOLDS)
    scored = rows.select("fold", "stroke", inference.fold_probability(model_features(), beta, "fold").alias("p"))
    observed = F.when(F.col("stroke") == 1, F.col("p")).otherwise(1 - F.col("p"))
    tests = scored.groupBy("fold").agg(F.count("*").alias("n_test"), F.avg(-F.log(observed)).alias("log_loss"))
    area = metrics.roc_auc(scored, "stroke", "p", by=["fold"]).select("fold", "n_pos", "auc")
    every = spark.range(1, FOLDS + 1).select(F.col("id").cast("int").alias("fold"))
    n_test, n_pos = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n_test", "n_pos"))
    return every.join(tests, "fold", "left").join(area, "fold", "left").select(
        "fold", (F.lit(rows.count()) - n_test).alias("n_train"), n_test.alias("n_test"), n_pos.alias("n_pos"), "auc", "log_loss"
    )
