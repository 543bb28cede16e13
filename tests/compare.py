"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

HR_TABLES = ("employees", "departments", "dept_emp", "salaries", "exits", "dept_emp_changes", "salary_changes")


def duckdb_rows(path: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the HR tables under ``path`` registered as views."""
    con = duckdb.connect()
    try:
        for name in HR_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
        rel = con.execute(sql)
        cols = [d[0] for d in rel.description]
        return cols, rel.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff_report(expected: Counter, actual: Counter, limit: int = 8) -> str:
    missing = expected - actual
    extra = actual - expected
    lines = [f"missing {sum(missing.values())} rows, extra {sum(extra.values())} rows"]
    for row, n in list(missing.items())[:limit]:
        lines.append(f"  missing x{n}: {row}")
    for row, n in list(extra.items())[:limit]:
        lines.append(f"  extra   x{n}: {row}")
    return "\n".join(lines)
