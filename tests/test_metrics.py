"""Classification metrics and ROC against worked examples and brute force."""

import numpy as np
import pytest

from statforge.operators import metrics


def test_confusion_and_rates_example(spark):
    df = spark.createDataFrame(list(zip([1, 1, 1, 0, 0], [1, 1, 0, 1, 0])), "y int, p int")
    s = metrics.classification_summary(df, "y", "p").first()
    assert (s["tp"], s["fn"], s["fp"], s["tn"]) == (2, 1, 1, 1)
    assert (s["precision"], s["recall"], s["f1"]) == pytest.approx((2 / 3, 2 / 3, 2 / 3))
    assert s["accuracy"] == pytest.approx(0.6)


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "y int, p int")
    s = metrics.classification_summary(df, "y", "p").first()
    assert (s["precision"], s["recall"], s["f1"]) == (0.0, 0.0, 0.0)


def test_auc_example_and_brute_force(spark):
    df = spark.createDataFrame(list(zip([0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8])), "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()["auc"] == pytest.approx(0.875)
    rng = np.random.default_rng(2)
    y = rng.integers(0, 2, 300)
    s = np.round(rng.random(300), 2)
    d = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y int, s double").repartition(4)
    pos, neg = s[y == 1], s[y == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert metrics.roc_auc(d, "y", "s").first()["auc"] == pytest.approx(want)


def test_roc_curve_points(spark):
    df = spark.createDataFrame(list(zip([0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8])), "y int, s double")
    got = {r["threshold"]: (r["tpr"], r["fpr"]) for r in metrics.roc_curve(df, "y", "s").collect()}
    assert got == {None: (0.0, 0.0), 0.8: (0.5, 0.0), 0.4: (1.0, 0.5), 0.1: (1.0, 1.0)}


def test_loss_accuracy_rmse(spark):
    df = spark.createDataFrame([(1, 0.9, 1), (0, 0.2, 0), (1, 0.0, 0)], "y int, p double, c int")
    row = df.agg(metrics.log_loss("y", "p").alias("l"), metrics.accuracy("y", "c").alias("a")).first()
    want = -(np.log(0.9) + np.log(0.8) + np.log(1e-7)) / 3
    assert row["l"] == pytest.approx(want) and row["a"] == pytest.approx(2 / 3)
