"""Every report with one exact answer equals its plain-SQL definition run in DuckDB.

The SQL builds the snapshot from every spell x pay pair and bands with NTILE over
a window, so it checks the packed aggregation keys and both banding plans.
"""

from __future__ import annotations

import pytest

from compare import diff_report, duckdb_rows, multiset
from leavewise import jobs
from leavewise.plans.sql_definitions import REPORT_SQL

# Streaming has its own test with files arriving in several batches.
NAMES = sorted(n for n in REPORT_SQL if n != "streaming_department_rates")


def _check(spark, path, name):
    df = getattr(jobs, name)(spark, path)
    got = df.collect()
    cols, expected = duckdb_rows(path, REPORT_SQL[name])
    assert list(df.columns) == cols
    exp, act = multiset(expected), multiset(got)
    assert act == exp, diff_report(exp, act)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
