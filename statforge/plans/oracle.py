"""Reference SQL for jobs whose result DuckDB can state exactly.

Each ``sql/<job>.sql`` file is a DuckDB query over the tables registered as
views under their own names.  Tests run it beside the Spark job and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
