"""Classification and regression metrics as single aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge.operators.ordering import running_total


def confusion_counts(df: DataFrame, label: str, pred: str) -> DataFrame:
    """TP, TN, FP, FN in one pass, class 1 positive."""
    y, p = F.col(label), F.col(pred)
    return df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def with_prf1(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1, each 0 when its denominator is 0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    out = counts.withColumn("precision", _ratio(tp, tp + fp)).withColumn("recall", _ratio(tp, tp + fn))
    pr, rc = F.col("precision"), F.col("recall")
    return out.withColumn("f1", _ratio(F.lit(2.0) * pr * rc, pr + rc))


def classification_summary(df: DataFrame, label: str, pred: str) -> DataFrame:
    """n, accuracy, precision, recall and F1 in one pass."""
    c = confusion_counts(df, label, pred)
    c = with_prf1(c)
    total = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return c.withColumn("n_test", total).withColumn("accuracy", _ratio(F.col("tp") + F.col("tn"), total))


def accuracy(label: str, pred: str) -> Column:
    """Share of rows whose prediction equals the label."""
    return F.avg(F.when(F.col(label) == F.col(pred), F.lit(1.0)).otherwise(F.lit(0.0)))


def log_loss(label: str, prob: str, eps: float = 1e-7) -> Column:
    """Mean binary cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.lit(1.0 - eps), F.greatest(F.lit(eps), F.col(prob)))
    y = F.col(label).cast("double")
    return F.avg(-(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p)))


def rmse(label: str, pred: str) -> Column:
    """Root mean squared error."""
    e = F.col(label) - F.col(pred)
    return F.sqrt(F.avg(e * e))


def _score_table(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("_neg"),
    )


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """tpr and fpr at every distinct score, a higher score meaning positive.

    Scores are reduced to one row each with positive and negative counts,
    then summed from the top in parallel ranges.  One extra row with a null
    threshold has both rates 0.
    """
    scored = df.where(F.col(score).isNotNull())
    tab = _score_table(scored, label, score)
    tot = tab.agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("n")).first()
    pos, neg = int(tot["p"] or 0), int(tot["n"] or 0)
    cum = running_total(tab, ["threshold"], ["_pos", "_neg"], out=["_cp", "_cn"], descending=True)
    rate = lambda c, d: F.when(F.lit(d) > 0, F.col(c) / F.lit(float(d) if d else 1.0))
    curve = cum.select("threshold", rate("_cp", pos).alias("tpr"), rate("_cn", neg).alias("fpr"))
    spark = df.sparkSession
    origin = spark.createDataFrame(
        [(None, 0.0 if pos else None, 0.0 if neg else None)], "threshold double, tpr double, fpr double"
    )
    return curve.unionByName(origin)


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve, tied scores counting half; one row, or one per group of ``by``."""
    scored = df.where(F.col(score).isNotNull())
    tab = _score_table(scored, label, score, by)
    cum = running_total(tab, ["threshold"], ["_pos"], partition_by=by, out=["_cp"], descending=True)
    above = F.col("_cp") - F.col("_pos")
    agg = cum.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_neg").cast("double") * (above.cast("double") + F.lit(0.5) * F.col("_pos"))).alias("_u"),
    )
    return agg.select(
        *by,
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
        ).alias("auc"),
    )
