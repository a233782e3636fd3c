"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "health_survey", "health_survey_weights", "stroke_patients", "krk_positions", "phone_train_lines", "phone_test_lines",
    "house_listings", "survey_estimates", "country_averages",
]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", _norm(x) if x is not None else 0) for x in row)


def same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9):
    """Compare two row lists as multisets, floats to a tolerance."""
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if not (x is None and y is None):
                    return False, f"null mismatch: {ra} vs {rb}"
                continue
            if isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"values differ: {ra} vs {rb}"
            elif hasattr(x, "isoformat") or hasattr(y, "isoformat"):
                if str(x) != str(y):
                    return False, f"values differ: {ra} vs {rb}"
            elif x != y:
                return False, f"values differ: {ra} vs {rb}"
    return True, ""
