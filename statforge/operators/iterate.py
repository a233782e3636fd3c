"""Run an iterative fit over a DataFrame, one Spark job per step.

A fit is two pure functions: ``partial(arrays, state)`` returns model-sized
sums (a dict of NumPy arrays) over some rows, and ``step(state, sums)``
returns the next state and whether the fit is done.  Sums over all rows are
the sums of the partial sums, so rows can be dealt to tasks in any way.

Each task adds up its partial sums Arrow batch by Arrow batch, so it never
holds more than one batch of rows.  The sums of many tasks are added on the
executors, ``FAN_IN`` at a time, before the last few reach the driver.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partial sums that one task, or the driver, adds up.
FAN_IN = 32

# Task code here is shipped by value, so executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _arrays(pdf: pd.DataFrame, names: Sequence[str]) -> dict:
    return {n: pdf[n].to_numpy(dtype=float) for n in names}


def add_sums(a: dict | None, b: dict) -> dict:
    """The sums of two sets of rows, from the sums of each."""
    if a is None:
        return {k: np.array(v, dtype=float) for k, v in b.items()}
    return {k: a[k] + np.asarray(v, dtype=float) for k, v in b.items()}


def _added(frames) -> pd.DataFrame:
    total = None
    for pdf in frames:
        for blob in pdf["blob"]:
            total = add_sums(total, pickle.loads(blob))
    return pd.DataFrame({"blob": [] if total is None else [pickle.dumps(total)]})


def sums_over(source: DataFrame, columns: Sequence[str], partial: Callable[[dict, dict], dict], state: dict, parts: int) -> dict:
    """``partial`` summed over all rows of ``source``, which has ``parts`` partitions."""
    cols = list(columns)

    def part(it):
        total = None
        for pdf in it:
            if len(pdf):
                total = add_sums(total, partial(_arrays(pdf, cols), state))
        if total is not None:
            yield pd.DataFrame({"blob": [pickle.dumps(total)]})

    sums = source.mapInPandas(part, "blob binary")
    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        sums = sums.repartition(parts).mapInPandas(lambda it: iter([_added(it)]), "blob binary")
    total = None
    for r in sums.collect():
        total = add_sums(total, pickle.loads(r["blob"]))
    if total is None:
        total = add_sums(None, partial({n: np.zeros(0) for n in cols}, state))
    return total


def iterate(
    data: DataFrame,
    columns: Sequence[str],
    state: dict,
    partial: Callable[[dict, dict], dict],
    step: Callable[[dict, dict], tuple[dict, bool]],
    max_steps: int = 10_000,
) -> dict:
    """Run ``step`` until it reports done; returns the final state."""
    source = data.select(*[F.col(c).cast("double").alias(c) for c in columns])
    parts = source.rdd.getNumPartitions()
    for _ in range(max_steps):
        state, done = step(state, sums_over(source, columns, partial, state, parts))
        if done:
            break
    return state
