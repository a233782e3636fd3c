"""Phone price classes from raw specification lines.

Tables ``phone_train_lines`` and ``phone_test_lines`` hold one raw text
line each (21 comma-separated fields).  Lines that do not parse are set aside
with a reason; the classifiers predict ``price_range >= 1`` from ten fields.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.operators import inference, metrics
from statforge.operators.iterate import iterate
from statforge.session import cached_for_iterations, read_table, scratch_path
from statforge.sources.csv import write_table
from statforge.sources.lines import parse_lines

# The 21 fields of a line, in order.
FIELDS = [
    "battery_power", "blue", "clock_speed", "dual_sim", "fc", "four_g", "int_memory", "m_dep",
    "mobile_wt", "n_cores", "pc", "px_height", "px_width", "ram", "sc_h", "sc_w", "talk_time",
    "three_g", "touch_screen", "wifi", "price_range",
]
DECIMAL_FIELDS = {"clock_speed", "m_dep"}
# The ten features the classifiers use (fields 1, 3, 5 and 7 to 13).
FEATURES = [
    "battery_power", "clock_speed", "fc", "int_memory", "m_dep", "mobile_wt", "n_cores", "pc",
    "px_height", "px_width",
]
LABEL = "price_range"
LOGISTIC_REG = 0.5
SVM_REG = 0.2
SVM_STEPS = 100
SVM_TOL = 1e-3

TYPED_KINDS = {f: ("double" if f in DECIMAL_FIELDS else "int") for f in FIELDS}
# For the classifiers every used field only needs to be a finite number.
NUMERIC_KINDS = {f: "double" for f in FIELDS}


def tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "phone_train_lines").select(F.lit("train").alias("source"), "line")
    test = read_table(spark, data_dir, "phone_test_lines").select(F.lit("test").alias("source"), "line")
    return train.unionByName(test)


def quarantine(lines: DataFrame) -> DataFrame:
    """Typed 21-field rows plus ``_valid`` / ``_reason`` for every line."""
    return parse_lines(lines, "line", FIELDS, TYPED_KINDS, keep=["source"])


def quarantine_lines(lines: DataFrame, valid_path: str, rejected_path: str) -> DataFrame:
    """Write valid lines as a typed table and rejected lines with their reason."""
    parsed = quarantine(lines).cache()
    try:
        write_table(parsed.where("_valid").select("source", *FIELDS), valid_path)
        write_table(parsed.where(~F.col("_valid")).select("source", "line", F.col("_reason").alias("reason")), rejected_path)
    finally:
        parsed.unpersist()
    return lines.sparkSession.read.parquet(valid_path)


def phone_lines_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every valid line; rejected lines go to a quarantine table beside it."""
    base = out_dir or scratch_path(spark, "phone_lines")
    return quarantine_lines(tagged_lines(spark, data_dir), f"{base}/valid", f"{base}/quarantine")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its numeric features and price class, and whether it is valid for the classifiers."""
    return parse_lines(lines, "line", FIELDS, NUMERIC_KINDS, required=FEATURES + [LABEL])


def high_price():
    """1 when the price class is at least 1, else 0."""
    return F.when(F.col(LABEL) >= 1, F.lit(1)).otherwise(F.lit(0))


def labelled_rows(lines: DataFrame) -> DataFrame:
    """Valid lines as (features..., y) with y = 1 when price_range >= 1."""
    return parsed_lines(lines).where("_valid").select(*FEATURES, high_price().alias("y"))


def _score(test: DataFrame, score) -> DataFrame:
    pred = F.when(score > 0, F.lit(1)).otherwise(F.lit(0))
    return test.select("y", pred.alias("pred"))


def _report(train_rows: int, scored: DataFrame) -> DataFrame:
    c = metrics.with_prf1(metrics.confusion_counts(scored, "y", "pred"))
    return c.select(
        F.lit(train_rows).cast("long").alias("train_rows"),
        (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("test_rows"),
        "tp", "tn", "fp", "fn", "precision", "recall", "f1",
    )


def logistic_fit(train_lines: DataFrame) -> inference.LogisticFit:
    """L2 logistic regression without intercept, penalty on standardised weights."""
    train, _ = cached_for_iterations(labelled_rows(train_lines))
    try:
        sd = train.agg(*[F.stddev_samp(f).alias(f) for f in FEATURES]).first()
        scale = np.array([float(sd[f]) if sd[f] is not None else 0.0 for f in FEATURES])
        penalty = (LOGISTIC_REG / 2.0) * scale**2
        return inference.logistic_newton(
            train, "y", {f: F.col(f) for f in FEATURES}, intercept=False, penalty=penalty, tol=1e-13
        )
    finally:
        train.unpersist()


def logistic_job(train_lines: DataFrame, test_lines: DataFrame) -> DataFrame:
    """Train on one set of lines and report precision, recall and F1 on the other."""
    fit = logistic_fit(train_lines)
    return _report(fit.n, _score(labelled_rows(test_lines), fit.linear_predictor()))


def phone_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test precision, recall and F1 of the L2 logistic classifier."""
    return logistic_job(read_table(spark, data_dir, "phone_train_lines"), read_table(spark, data_dir, "phone_test_lines"))


def svm_weights(train: DataFrame, reg: float = SVM_REG, steps: int = SVM_STEPS, tol: float = SVM_TOL) -> tuple[np.ndarray, int]:
    """Linear SVM by full-batch subgradient steps w <- w (1 - reg s) - s g, s = 1 / sqrt(t)."""
    d = len(FEATURES)

    def partial(a, st):
        x = np.stack([a[f] for f in FEATURES], axis=1) if len(a["y"]) else np.zeros((0, d))
        yp = a["y"] * 2.0 - 1.0
        active = yp * (x @ st["w"]) < 1.0
        return {"g": -(x[active] * yp[active][:, None]).sum(axis=0), "n": np.array(len(yp))}

    def step(st, sums):
        t = st["t"] + 1
        n = float(sums["n"])
        g = sums["g"] / n if n else np.zeros(d)
        s = 1.0 / math.sqrt(t)
        w_new = st["w"] * (1.0 - reg * s) - s * g
        done = (t >= 2 and np.linalg.norm(w_new - st["w"]) < tol * max(np.linalg.norm(w_new), 1.0)) or t >= steps
        return {"w": w_new, "t": t, "n": n}, done

    st = iterate(train, FEATURES + ["y"], {"w": np.zeros(d), "t": 0, "n": 0.0}, partial, step, max_steps=steps)
    return st["w"], int(st["n"])


def svm_job(train_lines: DataFrame, test_lines: DataFrame) -> DataFrame:
    train, _ = cached_for_iterations(labelled_rows(train_lines))
    try:
        w, n = svm_weights(train)
    finally:
        train.unpersist()
    score = None
    for wj, f in zip(w, FEATURES):
        part = F.lit(float(wj)) * F.col(f).cast("double")
        score = part if score is None else score + part
    return _report(n, _score(labelled_rows(test_lines), score))


def phone_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test precision, recall and F1 of the subgradient-trained linear SVM."""
    return svm_job(read_table(spark, data_dir, "phone_train_lines"), read_table(spark, data_dir, "phone_test_lines"))
