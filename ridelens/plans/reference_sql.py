"""Reference SQL for the queries whose result can be stated in SQL.

Each query's SQL sits in ``plans/sql/<query>.sql`` and reads the tables
``trip_records``, ``station_directory`` and ``trip_lines`` under those
names. The shared steps (enriched and cleaned trips) live in
``_pipeline.sql`` and are placed in front of every query as common table
expressions. The SQL is written for DuckDB and is used by the tests to
check the Spark queries.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))


def reference_sql(name: str) -> str:
    """Full SQL text of query ``name``, with the shared steps in front."""
    prelude = _read("_pipeline")
    body = _read(name)
    if body[:4].upper() == "WITH":
        return f"WITH {prelude},\n{body[4:].lstrip()}"
    return f"WITH {prelude}\n{body}"
