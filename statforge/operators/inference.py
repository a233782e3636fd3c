"""Logistic regression fitted by Newton steps, each one Spark aggregation.

The rows never leave the executors: every step sends the current
coefficients into a codegen expression and aggregates the gradient and
X'WX (p + p (p + 1) / 2 sums).  Only those model-sized numbers reach the
driver, where a small linear system is solved.  The same fit serves the
unpenalised inference report (standard errors, Wald tests, odds ratios) and
L2-penalised classifiers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.operators.iterate import iterate
from statforge.session import cached_for_iterations

Z_95 = 1.959964


@dataclass
class LogisticFit:
    terms: list[str]
    coef: np.ndarray
    information: np.ndarray  # X'WX at the estimate (without any penalty)
    n: int
    iterations: int
    features: dict = field(default_factory=dict)  # term -> Column expression

    def linear_predictor(self) -> Column:
        eta = None
        for name, b in zip(self.terms, self.coef):
            x = self.features[name]
            part = F.lit(float(b)) * x
            eta = part if eta is None else eta + part
        return eta

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear_predictor()))

    def covariance(self) -> np.ndarray:
        return np.linalg.inv(self.information)

    def std_errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance()))


def _design(features: Mapping[str, Column], intercept: bool) -> dict:
    cols = {}
    if intercept:
        cols["intercept"] = F.lit(1.0)
    for k, v in features.items():
        cols[k] = v.cast("double")
    return cols


def logistic_newton(
    df: DataFrame,
    label: str,
    features: Mapping[str, Column],
    intercept: bool = True,
    penalty: Sequence[float] | None = None,
    max_iter: int = 100,
    tol: float = 1e-12,
) -> LogisticFit:
    """Maximum-likelihood (optionally L2-penalised) logistic regression.

    Minimises mean log-loss + sum_j penalty_j * b_j^2.  Raises on a
    single-class label, a singular design or divergence (separation).
    """
    design = _design(features, intercept)
    names = list(design)
    k = len(names)
    data, _ = cached_for_iterations(
        df.select(*[design[n].alias(f"_x{i}") for i, n in enumerate(names)], F.col(label).cast("double").alias("_y"))
    )
    cols = [f"_x{i}" for i in range(k)] + ["_y"]
    lam = np.zeros(k) if penalty is None else np.asarray(penalty, dtype=float)

    def partial(a, st):
        x = np.stack([a[f"_x{i}"] for i in range(k)], axis=1) if len(a["_y"]) else np.zeros((0, k))
        y = a["_y"]
        p = 1.0 / (1.0 + np.exp(-(x @ st["beta"])))
        w = p * (1.0 - p)
        margin = np.where(y > 0.5, 1.0, -1.0) * (x @ st["beta"])
        loss = np.logaddexp(0.0, -margin).sum()
        return {"h": (x * w[:, None]).T @ x, "g": x.T @ (y - p), "n": np.array(len(y)), "s": np.array(y.sum()), "loss": np.array(loss)}

    def step(st, sums):
        st = dict(st)
        n, pos = float(sums["n"]), float(sums["s"])
        st["n"], st["h"] = n, sums["h"]
        if st.get("final"):
            return st, True
        if n == 0 or pos == 0.0 or pos == n:
            st["error"] = "logistic fit needs both classes among the rows"
            return st, True
        loss = float(sums["loss"]) / n + float(lam @ st["beta"] ** 2)
        if st.get("near") and loss >= st["loss"]:
            return st, True  # rounding keeps the estimate from getting any better
        st["loss"] = loss
        grad = sums["g"] / n - 2.0 * lam * st["beta"]
        hess = sums["h"] / n + 2.0 * np.diag(lam)
        try:
            delta = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            st["error"] = "singular design matrix in logistic fit"
            return st, True
        if not np.all(np.isfinite(delta)):
            st["error"] = "logistic fit diverged"
            return st, True
        st["beta"] = st["beta"] + delta
        st["it"] += 1
        if np.max(np.abs(st["beta"])) > 1e6:
            st["error"] = "logistic fit diverged: the classes are separated"
            return st, True
        st["near"] = bool(np.max(np.abs(delta)) <= 1e-7 * (1.0 + np.max(np.abs(st["beta"]))))
        if np.max(np.abs(delta)) <= tol * (1.0 + np.max(np.abs(st["beta"]))):
            st["final"] = True  # one more pass gives X'WX at the estimate
        elif st["it"] >= max_iter:
            st["error"] = "logistic fit did not converge; the classes may be separated"
            return st, True
        return st, False

    try:
        st = iterate(data, cols, {"beta": np.zeros(k), "it": 0}, partial, step)
    finally:
        data.unpersist()
    if "error" in st:
        raise ValueError(st["error"])
    h = st["h"]
    if np.linalg.cond(h) > 1e15:
        raise ValueError("singular design matrix in logistic fit")
    return LogisticFit(names, st["beta"], h, int(st["n"]), st["it"], design)


def logistic_without_folds(
    df: DataFrame, label: str, features: Mapping[str, Column], fold: str, n_folds: int, max_iter: int = 100, tol: float = 1e-7
) -> np.ndarray:
    """Unpenalised logistic coefficients for each fold, fitted on the rows outside it.

    ``fold`` holds 1 to ``n_folds``.  All fits share every pass over the rows: a step is one Spark
    job whose state has one coefficient vector per fold, however many folds there are.  Returns one
    row per fold, intercept first.  Raises as :func:`logistic_newton` does.
    """
    design = _design(features, True)
    k, folds = len(design), np.arange(1, n_folds + 1)
    data, _ = cached_for_iterations(
        df.select(*[c.alias(f"_x{i}") for i, c in enumerate(design.values())], F.col(label).cast("double").alias("_y"), F.col(fold).cast("double").alias("_f"))
    )

    def partial(a, st):
        x, y = np.stack([a[f"_x{i}"] for i in range(k)], axis=1), a["_y"][:, None]
        used = a["_f"][:, None] != folds
        p = 1.0 / (1.0 + np.exp(-(x @ st["beta"].T)))
        squares = (x[:, :, None] * x[:, None, :]).reshape(len(x), k * k)
        return {"g": (used * (y - p)).T @ x, "h": (used * p * (1.0 - p)).T @ squares, "n": used.sum(axis=0), "s": (used * y).sum(axis=0)}

    def step(st, sums):
        if np.any((sums["s"] == 0) | (sums["s"] == sums["n"])):
            return st | {"error": "logistic fit needs both classes among the rows outside each fold"}, True
        hessian = sums["h"].reshape(-1, k, k)
        if np.any(np.linalg.cond(hessian) > 1e15):
            return st | {"error": "singular design matrix in logistic fit"}, True
        delta = np.linalg.solve(hessian, sums["g"][:, :, None])[:, :, 0]
        beta = st["beta"] + delta
        if not np.all(np.abs(beta) < 1e6) or st["it"] >= max_iter:
            return st | {"error": "logistic fit diverged; the classes may be separated"}, True
        # Newton steps square the error, so after one as small as tol the estimate is as exact as it gets.
        return {"beta": beta, "it": st["it"] + 1}, bool(np.all(np.abs(delta) <= tol * (1.0 + np.abs(beta))))

    try:
        st = iterate(data, [*(f"_x{i}" for i in range(k)), "_y", "_f"], {"beta": np.zeros((n_folds, k)), "it": 0}, partial, step)
    finally:
        data.unpersist()
    if "error" in st:
        raise ValueError(st["error"])
    return st["beta"]


def fold_probability(features: Mapping[str, Column], beta: np.ndarray, fold: str) -> Column:
    """The probability that the model of a row's own fold gives to label 1."""
    eta = F.lit(0.0)
    for x, per_fold in zip(_design(features, True).values(), beta.T):
        eta += F.get(F.array(*[F.lit(float(b)) for b in per_fold]), F.col(fold) - 1) * x
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper_tail(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution (regularised incomplete gamma)."""
    if x <= 0:
        return 1.0
    a = df / 2.0
    xx = x / 2.0
    if df % 2 == 0:
        # closed form: exp(-x/2) * sum_{i < df/2} (x/2)^i / i!
        term, total = 1.0, 1.0
        for i in range(1, int(a)):
            term *= xx / i
            total += term
        return math.exp(-xx) * total
    # series for the lower tail, then complement
    if xx < a + 1:
        s, term, n = 1.0 / a, 1.0 / a, 0
        while abs(term) > 1e-17 * abs(s) and n < 10000:
            n += 1
            term *= xx / (a + n)
            s += term
        lower = s * math.exp(-xx + a * math.log(xx) - math.lgamma(a))
        return max(0.0, 1.0 - lower)
    # continued fraction for the upper tail
    b, c, d = xx + 1.0 - a, 1e300, 1.0 / (xx + 1.0 - a)
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-xx + a * math.log(xx) - math.lgamma(a)) * h


def coefficient_table(spark: SparkSession, fit: LogisticFit, alpha: float = 0.05) -> DataFrame:
    """Estimate, standard error, Wald z, two-sided p and odds ratios per term."""
    se = fit.std_errors()
    rows = []
    for name, b, s in zip(fit.terms, fit.coef, se):
        z = float(b / s)
        p = normal_two_sided_p(z)
        rows.append(
            (
                name, float(b), float(s), z, p, bool(p < alpha), math.exp(b),
                math.exp(b - Z_95 * s), math.exp(b + Z_95 * s),
            )
        )
    schema = (
        "term string, estimate double, std_error double, z double, p_value double, significant boolean, "
        "odds_ratio double, or_low double, or_high double"
    )
    return spark.createDataFrame(rows, schema)


def covariance_long(spark: SparkSession, fit: LogisticFit) -> DataFrame:
    """inverse(X'WX) as (row_term, col_term, covariance) rows."""
    cov = fit.covariance()
    rows = [
        (a, b, float(cov[i, j])) for i, a in enumerate(fit.terms) for j, b in enumerate(fit.terms)
    ]
    return spark.createDataFrame(rows, "row_term string, col_term string, covariance double")


def wald_test(spark: SparkSession, fit: LogisticFit, terms: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Joint Wald test that the listed coefficients are all zero."""
    idx = [fit.terms.index(t) for t in terms]
    b = fit.coef[idx]
    v = fit.covariance()[np.ix_(idx, idx)]
    chi2 = float(b @ np.linalg.solve(v, b))
    df = len(idx)
    p = chi2_upper_tail(chi2, df)
    return spark.createDataFrame(
        [(chi2, df, p, bool(p < alpha))], "chi2 double, df int, p_value double, significant boolean"
    )
