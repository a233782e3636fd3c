"""Reproducible random numbers keyed by row identity.

A draw is a pure function of ``(seed, salt, key...)``: the first 13 hex digits
of ``md5("seed:salt:key...")`` read as an integer and divided by 2^52.  It does
not depend on partitioning, row order or retries, so a lost executor recomputes
the same sample.  The same formula is expressible in DuckDB, which lets tests
state exact expected samples.  Use a different ``salt`` per purpose so that
splits and samples drawn with one seed stay independent.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2**52)


def _as_col(k) -> Column:
    return F.col(k) if isinstance(k, str) else k


def keyed_uniform(seed: int, salt: str, *keys) -> Column:
    """Uniform number in [0, 1) for each row, keyed by integer or text columns."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [_as_col(k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(TWO_POW_52)


def scalar_uniform(seed: int, salt: str, *keys) -> float:
    """The same number as :func:`keyed_uniform`, for a key known on the driver."""
    text = ":".join([str(seed), salt] + [str(k) for k in keys])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:13], 16) / TWO_POW_52


def keyed_uniform_sql(seed: int, salt: str, *key_sql: str) -> str:
    """DuckDB text of :func:`keyed_uniform`, for reference queries in tests."""
    parts = [f"'{seed}'", f"'{salt}'"] + [f"CAST({k} AS VARCHAR)" for k in key_sql]
    return (
        f"(('0x' || substr(md5(concat_ws(':', {', '.join(parts)})), 1, 13))::BIGINT"
        f" / 4503599627370496.0)"
    )
