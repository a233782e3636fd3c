"""One-feature regressors fitted by Spark aggregations.

* Polynomial least squares in a Chebyshev basis on x scaled to [-1, 1]: one
  aggregation gathers every Chebyshev moment needed by all degrees at once
  (T_j T_k = (T_{j+k} + T_{|j-k|}) / 2), and each degree's small normal
  system is solved on the driver.
* A fully grown regression tree on one feature predicts the mean target of
  the training rows with the same value; other values take the nearest
  training value, the lower one when exactly midway.
* A forest of such trees on bootstrap resamples of exact size, drawn with
  keyed uniforms, and averaged over the first t trees.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statforge.functions.keyed import keyed_uniform
from statforge.operators.nearest import nearest_join
from statforge.operators.ordering import row_index
from statforge.session import checkpoint_dir


def _cheb(z: Column, m: int) -> Column:
    """The Chebyshev polynomial of degree ``m`` for ``z`` from -1 to 1."""
    zc = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), z))
    if m == 0:
        return F.lit(1.0)
    if m == 1:
        return zc
    return F.cos(F.lit(float(m)) * F.acos(zc))


class PolynomialFits:
    """Least-squares polynomials of several degrees in one feature."""

    def __init__(self, lo: float, hi: float, coefs: dict[int, np.ndarray]):
        self.lo, self.hi, self.coefs = lo, hi, coefs

    def scaled(self, x: Column) -> Column:
        if self.hi == self.lo:
            return F.lit(0.0)
        return (x - F.lit(self.lo)) * F.lit(2.0 / (self.hi - self.lo)) - F.lit(1.0)

    def predict(self, x: Column, degree: int) -> Column:
        z, expr = self.scaled(x), F.lit(0.0)
        # Powers of z also hold outside the training range, where z leaves [-1, 1].
        for power in reversed(np.polynomial.chebyshev.cheb2poly(self.coefs[degree])):
            expr = expr * z + F.lit(float(power))
        return expr


def fit_polynomials(train: DataFrame, x: str, y: str, degrees: Sequence[int]) -> PolynomialFits:
    """Fit every degree with one pass over the training rows."""
    top = max(degrees)
    bounds = train.agg(
        F.min(x).alias("lo"), F.max(x).alias("hi"), F.count_distinct(x).alias("nd"), F.count(F.lit(1)).alias("n")
    ).first()
    lo, hi, nd = float(bounds["lo"]), float(bounds["hi"]), int(bounds["nd"])
    fits = PolynomialFits(lo, hi, {})
    z = fits.scaled(F.col(x).cast("double"))
    yv = F.col(y).cast("double")
    aggs = [F.sum(_cheb(z, m)).alias(f"s{m}") for m in range(2 * top + 1)]
    aggs += [F.sum(yv * _cheb(z, m)).alias(f"b{m}") for m in range(top + 1)]
    row = train.agg(*aggs).first()
    s = np.array([float(row[f"s{m}"]) for m in range(2 * top + 1)])
    b = np.array([float(row[f"b{m}"]) for m in range(top + 1)])
    for d in degrees:
        if nd < d + 1:
            raise ValueError(f"degree {d} fit is rank-deficient: only {nd} distinct x values")
        g = np.array([[(s[j + k] + s[abs(j - k)]) / 2.0 for k in range(d + 1)] for j in range(d + 1)])
        if np.linalg.cond(g) > 1e13:
            raise ValueError(f"degree {d} fit is rank-deficient")
        fits.coefs[d] = np.linalg.solve(g, b[: d + 1])
    return fits


def tree_predictions(train: DataFrame, queries: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Fully grown one-feature regression tree: (by, x, prediction) per distinct query value."""
    by = list(by)
    # leaves feed the nearest-leaf search and the lookup of its mean; a reliable checkpoint computes them once
    checkpoint_dir(train.sparkSession)
    leaves = train.groupBy(*by, F.col(x).cast("double").alias("_sf_leaf")).agg(F.avg(y).alias("_sf_mean")).checkpoint(eager=True)
    qv = queries.select(*by, F.col(x).cast("double").alias(x)).where(F.col(x).isNotNull()).distinct()
    matched = nearest_join(qv, leaves, x, "_sf_leaf", "_sf_leaf", by=by, tie="lower", prefix="_sf_m")
    out = matched.join(
        leaves.withColumnRenamed("_sf_leaf", "_sf_m_sf_leaf"), [*by, "_sf_m_sf_leaf"], "left"
    )
    return out.select(*by, x, F.col("_sf_mean").alias("prediction"))


def bootstrap_forest_predictions(
    train: DataFrame, queries: DataFrame, x: str, y: str, key: str, n_trees: int, seed: int, salt: str = "forest"
) -> DataFrame:
    """Predictions of forests of 1..n_trees bootstrapped trees: (x, n_trees, prediction).

    Tree t draws n training rows with replacement, n being the training size;
    its leaves are the resample's means per value.  The forest of the first t
    trees averages their predictions.
    """
    spark = train.sparkSession
    indexed = row_index(train.select(key, F.col(x).cast("double").alias(x), F.col(y).cast("double").alias(y)), [key], out="_sf_pos")
    n = train.count()
    draws = spark.range(1, n + 1).select(
        F.col("id").alias("_sf_j"), F.explode(F.sequence(F.lit(1), F.lit(n_trees))).alias("tree")
    )
    draws = draws.withColumn(
        "_sf_pos", (F.floor(keyed_uniform(seed, salt, "tree", "_sf_j") * F.lit(n)) + 1).cast("long")
    )
    resampled = draws.join(indexed, "_sf_pos", "inner").select("tree", x, y)
    trees = queries.select(F.col(x).cast("double").alias(x)).distinct().select(
        x, F.explode(F.sequence(F.lit(1), F.lit(n_trees))).alias("tree")
    )
    per_tree = tree_predictions(resampled, trees, x, y, by=["tree"])
    run = Window.partitionBy(x).orderBy("tree").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_tree.select(
        x, F.col("tree").cast("int").alias("n_trees"), F.avg("prediction").over(run).alias("prediction")
    )
