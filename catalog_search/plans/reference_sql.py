"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, in DuckDB's dialect over the input
tables registered as views under their own names, what the query of the same
name returns.  Tests compare the Spark jobs with these brute-force
formulations.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f), encoding="utf-8") as fh:
                out[f[:-4]] = fh.read()
    return out
