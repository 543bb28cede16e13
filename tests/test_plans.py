"""Plan shape: no Python in batch reports, filters reach the scan, banding splits groups."""

from __future__ import annotations

import contextlib
import io
import os

from leavewise import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_batch_reports_run_without_python_udfs(spark, sf0001):
    for name in ("attrition_study", "input_quality_report", "band_rate_and_tenure", "volume_ranking"):
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_open_filter_is_pushed_to_parquet(spark, sf0001):
    plan = _plan(jobs.open_assignments(spark, sf0001))
    assert "PushedFilters: [IsNotNull(to_date), EqualTo(to_date,9999-01-01)]" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.rate_by_department(spark, sf0001))
    schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("from_date" not in s and "first_name" not in s for s in schemas)


def test_banding_never_ranks_whole_groups(spark, sf0001):
    for job in (jobs.department_bands, jobs.department_band_counts):
        assert "ntile" not in _plan(job(spark, sf0001)).lower()
