"""Kernel machines solved in the primal with explicit feature maps.

A Gram matrix grows with the square of the rows, so kernels are replaced by
feature maps phi with K(a, b) = phi(a) . phi(b):

* polynomial kernels map exactly onto weighted monomials;
* the Gaussian (RBF) kernel on one feature maps onto cosine and sine
  features at Gauss-Hermite quadrature nodes of its spectral density, a
  deterministic approximation that is very close for smooth targets.

The primal objective 0.5 |w|^2 + C * sum loss(f(x_i)), f = w . phi + b, is
minimised by Newton steps on a smoothed loss (a Huber-style rounding of the
kink of width ``delta``, decreased in stages).  Every step is one pass: each
partition maps its rows with NumPy and returns the objective, gradient and
Hessian at a ladder of step lengths along the current direction; the driver
adds these model-sized partial sums and keeps the best point.
"""

from __future__ import annotations

import warnings
import itertools
import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from statforge.operators.iterate import iterate
from statforge.session import cached_for_iterations

from pyspark import cloudpickle

# Task code here is shipped by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS = np.array([1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.0078125, 0.0])


# ------------------------------------------------------------ feature maps


class LinearMap:
    def __init__(self, dim: int):
        self.dim = dim

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return x


class PolyMap1D:
    """(a b + coef0)^degree on one feature, as weighted powers of a."""

    def __init__(self, degree: int = 3, coef0: float = 1.0, gamma: float = 1.0):
        self.degree, self.coef0, self.gamma = degree, coef0, gamma
        self.dim = degree + 1
        self.w = np.array(
            [math.sqrt(math.comb(degree, k) * coef0 ** (degree - k) * gamma**k) for k in range(degree + 1)]
        )

    def __call__(self, x: np.ndarray) -> np.ndarray:
        a = x[:, 0]
        return np.stack([self.w[k] * a**k for k in range(self.degree + 1)], axis=1)


class HomogeneousPolyMap:
    """(g a . b)^degree on d features, as all monomials of that exact degree."""

    def __init__(self, d: int, degree: int = 3, gamma: float = 1.0):
        self.combos = list(itertools.combinations_with_replacement(range(d), degree))
        weights = []
        for c in self.combos:
            counts = np.bincount(np.array(c), minlength=d)
            multinom = math.factorial(degree) / np.prod([math.factorial(int(k)) for k in counts])
            weights.append(math.sqrt(multinom) * gamma ** (degree / 2.0))
        self.w = np.array(weights)
        self.idx = np.array(self.combos)
        self.dim = len(self.combos)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        out = np.ones((x.shape[0], self.dim))
        for j in range(self.idx.shape[1]):
            out *= x[:, self.idx[:, j]]
        return out * self.w


class RbfMap1D:
    """exp(-gamma (a - b)^2) on one feature by Gauss-Hermite quadrature.

    K(a, b) = E[cos(w (a - b))] with w ~ N(0, 2 gamma); the expectation is
    replaced by a quadrature over the non-negative nodes.
    """

    def __init__(self, gamma: float, nodes: int = 96):
        t, wt = np.polynomial.hermite.hermgauss(nodes)
        omega = np.sqrt(2.0) * np.sqrt(2.0 * gamma) * t
        weight = wt / np.sqrt(np.pi)
        keep = omega >= 0
        self.omega = omega[keep]
        self.weight = np.where(self.omega > 0, 2.0 * weight[keep], weight[keep])
        self.dim = 2 * len(self.omega)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        a = x[:, :1] * self.omega[None, :]
        s = np.sqrt(self.weight)[None, :]
        return np.concatenate([s * np.cos(a), s * np.sin(a)], axis=1)


# ------------------------------------------------------------------ losses


def _eps_loss(r, eps, delta):
    a = np.abs(r) - eps
    loss = np.where(a <= 0, 0.0, np.where(a <= delta, a * a / (2 * delta), a - delta / 2))
    d1 = -np.sign(r) * np.clip(a / delta, 0.0, 1.0)  # derivative wrt f
    d2 = np.where((a > 0) & (a <= delta), 1.0 / delta, 0.0)
    return loss, d1, d2


def _hinge_loss(y, f, delta):
    m = y * f
    a = 1.0 - m
    loss = np.where(a <= 0, 0.0, np.where(a <= delta, a * a / (2 * delta), a - delta / 2))
    d1 = -y * np.clip(a / delta, 0.0, 1.0)
    d2 = np.where((a > 0) & (a <= delta), 1.0 / delta, 0.0)
    return loss, d1, d2


class PrimalModel:
    """f(x) = w . phi(x) + b."""

    def __init__(self, fmap, w: np.ndarray, b: float):
        self.fmap, self.w, self.b = fmap, w, b

    def decision(self, x: np.ndarray) -> np.ndarray:
        return self.fmap(x) @ self.w + self.b


def fit_primal(
    df: DataFrame,
    inputs: Sequence[str],
    target: str,
    fmap,
    loss: str,
    C: float,
    eps: float = 0.1,
    weight: str | None = None,
    deltas: Sequence[float] = (1.0, 0.3, 0.1, 0.03, 0.01),
    max_iter: int = 200,
    tol: float = 1e-7,
) -> PrimalModel:
    """Minimise 0.5 |w|^2 + C * sum(weight * loss) by staged smoothed Newton steps.

    ``loss`` is 'eps' (epsilon-insensitive regression) or 'hinge' (labels
    must be -1 / +1).  ``inputs`` are the raw numeric columns fed to ``fmap``.
    """
    dim = fmap.dim
    k = dim + 1
    n_in = len(inputs)
    cols = [F.col(c).cast("double").alias(f"_sf_x{i}") for i, c in enumerate(inputs)]
    wcol = F.col(weight).cast("double") if weight else F.lit(1.0)
    data, _ = cached_for_iterations(df.select(*cols, F.col(target).cast("double").alias("_sf_y"), wcol.alias("_sf_w")))
    names = [f"_sf_x{i}" for i in range(n_in)] + ["_sf_y", "_sf_w"]
    reg = np.ones(k)
    reg[-1] = 0.0
    deltas = list(deltas)

    def partial(a, st):
        points = st["points"]
        m = points.shape[0]
        mode, delta = st["mode"], st["delta"]
        obj = np.zeros(m)
        grad = np.zeros((m, k))
        second = st["phase"] != "line"  # trial points need their objective only
        hess = np.zeros((m, k, k) if second else 0)
        if len(a["_sf_y"]):
            y, wt = a["_sf_y"], a["_sf_w"]
            x = np.stack([a[f"_sf_x{i}"] for i in range(n_in)], axis=1)
            z = np.concatenate([fmap(x), np.ones((len(y), 1))], axis=1)
            f = z @ points.T
            for j in range(m):
                if mode == "sq":
                    r = f[:, j] - y
                    lv, d1, d2 = 0.5 * r * r, r, np.ones_like(r)
                elif mode == "eps":
                    lv, d1, d2 = _eps_loss(y - f[:, j], eps, delta)
                else:
                    lv, d1, d2 = _hinge_loss(y, f[:, j], delta)
                obj[j] = np.dot(wt, lv)
                if not second:
                    continue
                grad[j] = z.T @ (wt * d1)
                band = d2 > 0
                if band.any():
                    zb = z[band]
                    hess[j] = (zb * (wt[band] * d2[band])[:, None]).T @ zb
        return {"obj": obj, "grad": grad, "hess": hess}

    def direction(st):
        scale = max(1.0, float(np.max(np.abs(np.diag(st["h"])))))
        try:
            d = -np.linalg.solve(st["h"] + st["mu"] * scale * np.eye(k), st["g"])
        except np.linalg.LinAlgError:
            d = -st["g"] / scale
        return st["point"][None, :] + STEPS[:, None] * d[None, :]

    def start_stage(st, stage):
        st.update(stage=stage, phase="stage", delta=deltas[stage], mode=loss, it=0, mu=1e-9,
                  points=st["point"][None, :])
        return st

    def step(st, sums):
        st = dict(st)
        if st["phase"] == "init":
            h0 = np.diag(reg) + C * sums["hess"][0]
            ridge = 1e-9 * max(1.0, float(np.max(np.abs(np.diag(h0))))) * np.eye(k)
            st["point"] = -np.linalg.solve(h0 + ridge, C * sums["grad"][0])
            return start_stage(st, 0), False
        if st["phase"] == "stage":
            # objective, gradient and Hessian at the point reached so far
            p = st["point"]
            st["obj"] = 0.5 * np.dot(p[:-1], p[:-1]) + C * sums["obj"][0]
            st["g"] = reg * p + C * sums["grad"][0]
            st["h"] = np.diag(reg) + C * sums["hess"][0]
            st["phase"] = "line"
            st["points"] = direction(st)
            return st, False
        cands = st["points"]
        totals = 0.5 * np.sum(cands[:, :-1] ** 2, axis=1) + C * sums["obj"]
        best = int(np.argmin(totals))
        st["it"] += 1
        finished = False
        if STEPS[best] == 0.0:
            st["mu"] *= 100.0
            finished = st["mu"] > 1e6
            moved = False
        else:
            improved = st["obj"] - totals[best]
            st["mu"] = max(1e-9, st["mu"] / 10.0)
            st["point"] = cands[best]
            moved = True
            finished = improved <= tol * max(1.0, abs(st["obj"]))
        if finished or st["it"] >= max_iter:
            st["unfinished"] = st.get("unfinished", 0) + (not finished)
            if st["stage"] + 1 >= len(deltas):
                return st, True
            return start_stage(st, st["stage"] + 1), False
        if moved:
            st.update(phase="stage", points=st["point"][None, :])
        else:
            st["points"] = direction(st)
        return st, False

    init = {"phase": "init", "mode": "sq", "delta": 1.0, "points": np.zeros((1, k))}
    try:
        st = iterate(data, names, init, partial, step)
    finally:
        data.unpersist()
    if st.get("unfinished"):
        warnings.warn(f"kernel fit: {st['unfinished']} of {len(deltas)} stages ended after {max_iter} steps without converging", stacklevel=2)
    return PrimalModel(fmap, st["point"][:-1], float(st["point"][-1]))


def predict_frame(df: DataFrame, inputs: Sequence[str], model: PrimalModel, out: str = "decision") -> DataFrame:
    """Add the decision value of a primal model, computed in Arrow batches."""
    fields = df.schema.fields + [StructField(out, DoubleType())]

    def part(it):
        for pdf in it:
            if pdf.empty:
                pdf[out] = pd.Series(dtype=float)
                yield pdf
                continue
            x = pdf[list(inputs)].to_numpy(dtype=float)
            pdf[out] = model.decision(x)
            yield pdf

    return df.mapInPandas(part, StructType(fields))
