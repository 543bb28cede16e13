"""The whole study in one run, keeping its shared results for the session.

The snapshot feeds every report, so it is built once and kept (see
:func:`leavewise.operators.keep_result`); the department and hire-year bandings
are each computed once and shared by the reports that use them. Running the
study again replaces the kept results.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from leavewise.operators import drop_result, keep_result
from leavewise.plans import cohorts, departments, findings, snapshot, tenure
from leavewise.sources import HRTables

LEAVERS_VIEW = "departed_employees"
SNAPSHOT_VIEW = "emp_salary"
BAND_COUNTS_VIEW = "departed_employees_count"
TENURE_VIEW = "departed_employees_avg_tenure"
COHORT_COUNTS_VIEW = "cohort_salary_counts"
#: Reports that can be read by name after a run.
REPORT_VIEWS = (
    "rate_by_department",
    "rate_by_department_band",
    "band_rate_and_tenure",
    "rate_by_cohort_band",
    "rate_by_cohort_department_band",
    "company_rate_by_band",
    "department_band_gap",
    "cohort_band_gap",
)
KEPT_VIEWS = (LEAVERS_VIEW, SNAPSHOT_VIEW, BAND_COUNTS_VIEW, TENURE_VIEW, COHORT_COUNTS_VIEW, *REPORT_VIEWS)


@dataclass(frozen=True)
class StudyResults:
    """Every report of the study, as DataFrames over the kept results."""

    leavers: DataFrame
    snapshot: DataFrame
    rate_by_department: DataFrame
    department_band_counts: DataFrame
    rate_by_department_band: DataFrame
    leaver_tenure_by_band: DataFrame
    band_rate_and_tenure: DataFrame
    rate_by_cohort_band: DataFrame
    rate_by_cohort_department_band: DataFrame
    company_rate_by_band: DataFrame
    department_band_gap: DataFrame
    cohort_band_gap: DataFrame


def materialize_snapshot(tables: HRTables, name: str = SNAPSHOT_VIEW, durable: bool | None = None) -> DataFrame:
    """Build the snapshot once, keep it as ``name`` and return it read back from there."""
    built = snapshot.workforce_snapshot(tables.dept_emp, tables.salaries, tables.departments)
    return keep_result(built, name, durable=durable)


def run_study(tables: HRTables, leaver_floor: int = cohorts.LEAVER_FLOOR, durable: bool | None = None) -> StudyResults:
    """Run every step from the four tables; kept results replace those of an earlier run."""
    leaver_rows = keep_result(
        snapshot.leavers(tables.dept_emp, tables.salaries, tables.departments), LEAVERS_VIEW, durable=durable
    )
    current = snapshot.current_staff(tables.dept_emp, tables.salaries, tables.departments)
    snap = keep_result(current.unionByName(leaver_rows), SNAPSHOT_VIEW, durable=durable)

    by_department = departments.rate_by_department(snap)
    band_counts = keep_result(
        departments.department_band_counts(snap), BAND_COUNTS_VIEW, durable=durable
    )
    labelled = departments.rate_by_department_band(band_counts)

    hired = snapshot.with_hire_date(snap, tables.employees)
    tenure_by_band = keep_result(tenure.leaver_tenure_by_band(hired), TENURE_VIEW, durable=durable)
    side_by_side = tenure.band_rate_and_tenure(band_counts, tenure_by_band)

    cohort_banded = keep_result(cohorts.cohort_counted(hired), COHORT_COUNTS_VIEW, durable=durable)
    cohort_band_rates = cohorts.rate_by_cohort_band(cohort_banded)
    cells = cohorts.cohort_department_band_cells(cohort_banded)
    floored = cohorts.rate_by_cohort_department_band(cells, leaver_floor)

    results = StudyResults(
        leavers=leaver_rows,
        snapshot=snap,
        rate_by_department=by_department,
        department_band_counts=band_counts,
        rate_by_department_band=labelled,
        leaver_tenure_by_band=tenure_by_band,
        band_rate_and_tenure=side_by_side,
        rate_by_cohort_band=cohort_band_rates,
        rate_by_cohort_department_band=floored,
        company_rate_by_band=findings.company_rate_by_band(band_counts),
        department_band_gap=findings.department_band_gap(band_counts),
        cohort_band_gap=findings.cohort_band_gap(cohorts.cohort_band_counts(cohort_banded)),
    )
    return replace(results, **{name: keep_result(getattr(results, name), name, durable=durable) for name in REPORT_VIEWS})


def drop_study(spark) -> None:
    """Drop every kept result of the study; no error for those that are absent."""
    for name in KEPT_VIEWS:
        drop_result(spark, name)
