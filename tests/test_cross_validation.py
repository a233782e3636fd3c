"""Cross-validation of the stroke model: folds of whole patients, and scores of unseen rows."""

import numpy as np
import pytest

from statforge.plans import stroke


def test_folds_and_scores(spark, sf001):
    rows = stroke.patient_folds(stroke.analysis_rows(spark, sf001)).toPandas()
    sizes = rows.drop_duplicates("id").groupby("fold").size()
    assert len(sizes) == 10 and sizes.max() - sizes.min() <= 1 and rows.groupby("id")["fold"].nunique().max() == 1
    report = stroke.stroke_cross_validation(spark, sf001).toPandas().set_index("fold").sort_index()
    assert (report["n_train"] + report["n_test"] == len(rows)).all() and report["n_test"].sum() == len(rows)

    private = ~rows["work_type"].isin(list(stroke.WORK_LABELS))
    x = np.column_stack([np.ones(len(rows)), rows["bmi_n"], rows["glucose"], private, rows["Residence_type"] == "Urban"]).astype(float)
    y, fold = rows["stroke"].to_numpy(), rows["fold"].to_numpy()
    for f in (1, 10):
        beta, train = np.zeros(5), fold != f
        for _ in range(30):
            p = 1 / (1 + np.exp(-x[train] @ beta))
            beta += np.linalg.solve((x[train] * (p * (1 - p))[:, None]).T @ x[train], x[train].T @ (y[train] - p))
        p, label = 1 / (1 + np.exp(-x[~train] @ beta)), y[~train]
        wins = (p[label == 1][:, None] > p[label == 0]).mean() + 0.5 * (p[label == 1][:, None] == p[label == 0]).mean()
        assert report.loc[f, "n_pos"] == label.sum() and report.loc[f, "auc"] == pytest.approx(wins, abs=1e-9)
        assert report.loc[f, "log_loss"] == pytest.approx(-np.log(np.where(label == 1, p, 1 - p)).mean(), abs=1e-9)
