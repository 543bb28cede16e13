"""Runnable jobs: each reads the HR extracts under ``path`` and returns one report.

Every job takes ``(spark, path)``, where ``path`` is a folder holding
``employees.parquet``, ``departments.parquet``, ``dept_emp.parquet`` and
``salaries.parquet``; some also read the exit forms or later deliveries there. Jobs
return a DataFrame. Those that keep results, cut pay bands, stream or fit a model do that part when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leavewise.plans import (
    agreement,
    approx,
    cohorts,
    common_date,
    departments,
    drivers,
    exits,
    findings,
    movement,
    quality,
    refresh,
    report_book,
    retention,
    risk,
    snapshot,
    study,
    tenure,
    trial,
)
from leavewise.operators import keep_result
from leavewise.operators.storage import written
from leavewise.sources import load_hr_tables, read_table, table_row_counts


def _snap(spark: SparkSession, path: str):
    t = load_hr_tables(spark, path)
    return t, snapshot.workforce_snapshot(t.dept_emp, t.salaries, t.departments)


def _hired(spark: SparkSession, path: str):
    t, snap = _snap(spark, path)
    return t, snapshot.with_hire_date(snap, t.employees)


def _band_counts(spark: SparkSession, path: str) -> DataFrame:
    _, snap = _snap(spark, path)
    return departments.department_band_counts(snap)


def _cohort_counted(spark: SparkSession, path: str) -> DataFrame:
    _, hired = _hired(spark, path)
    return cohorts.cohort_counted(hired)


# --- histories -------------------------------------------------------------


def hr_table_counts(spark: SparkSession, path: str) -> DataFrame:
    return table_row_counts(load_hr_tables(spark, path))


def open_assignments(spark: SparkSession, path: str) -> DataFrame:
    return snapshot.open_assignments(load_hr_tables(spark, path).dept_emp)


def assignment_pay_pairs(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return snapshot.assignment_pay_pairs(t.dept_emp, t.salaries)


def named_assignments(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return snapshot.named_assignments(t.dept_emp, t.departments)


def unknown_department_assignments(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return snapshot.unknown_department_assignments(t.dept_emp, t.departments)


def leaver_assignments(spark: SparkSession, path: str) -> DataFrame:
    return snapshot.leaver_assignments(load_hr_tables(spark, path).dept_emp)


def latest_pay_per_person(spark: SparkSession, path: str) -> DataFrame:
    return snapshot.latest_pay_per_person(load_hr_tables(spark, path).salaries)


def latest_assignment_per_person(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return snapshot.latest_assignment_per_person(t.dept_emp, t.departments)


def latest_record_per_person(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return snapshot.latest_record_per_person(t.dept_emp, t.salaries, t.departments)


# --- snapshot --------------------------------------------------------------


def leavers(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return snapshot.leavers(t.dept_emp, t.salaries, t.departments)


def current_staff(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return snapshot.current_staff(t.dept_emp, t.salaries, t.departments)


def workforce_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return _snap(spark, path)[1]


def materialized_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return study.materialize_snapshot(load_hr_tables(spark, path))


def snapshot_with_hire_date(spark: SparkSession, path: str) -> DataFrame:
    return _hired(spark, path)[1]


# --- departments -------------------------------------------------------------


def rate_by_department(spark: SparkSession, path: str) -> DataFrame:
    return departments.rate_by_department(_snap(spark, path)[1])


def company_departure_rate(spark: SparkSession, path: str) -> DataFrame:
    return departments.company_departure_rate(_snap(spark, path)[1])


def department_bands(spark: SparkSession, path: str) -> DataFrame:
    return departments.department_bands(_snap(spark, path)[1])


def department_band_counts(spark: SparkSession, path: str) -> DataFrame:
    return _band_counts(spark, path)


def rate_by_department_band(spark: SparkSession, path: str) -> DataFrame:
    return departments.rate_by_department_band(_band_counts(spark, path))


def department_band_edges(spark: SparkSession, path: str) -> DataFrame:
    return departments.department_band_edges(departments.department_counted(_snap(spark, path)[1]))


def department_band_rate_pivot(spark: SparkSession, path: str) -> DataFrame:
    return departments.department_band_rate_pivot(_band_counts(spark, path))


def department_current_headcount(spark: SparkSession, path: str) -> DataFrame:
    return departments.department_current_headcount(_snap(spark, path)[1])


def leaver_share_by_department(spark: SparkSession, path: str) -> DataFrame:
    return departments.leaver_share_by_department(_snap(spark, path)[1])


def shared_department_names(spark: SparkSession, path: str) -> DataFrame:
    return departments.shared_department_names(load_hr_tables(spark, path).departments)


def empty_departments(spark: SparkSession, path: str) -> DataFrame:
    t, snap = _snap(spark, path)
    return departments.empty_departments(t.departments, snap)


# --- tenure ------------------------------------------------------------------


def leaver_tenure_years(spark: SparkSession, path: str) -> DataFrame:
    return tenure.leaver_tenure_years(_hired(spark, path)[1])


def leaver_tenure_by_band(spark: SparkSession, path: str) -> DataFrame:
    return tenure.leaver_tenure_by_band(_hired(spark, path)[1])


def band_rate_and_tenure(spark: SparkSession, path: str) -> DataFrame:
    t, snap = _snap(spark, path)
    snap = written(snap, "snapshot")
    counts = departments.department_band_counts(snap)
    by_band = tenure.leaver_tenure_by_band(snapshot.with_hire_date(snap, t.employees))
    return tenure.band_rate_and_tenure(counts, by_band)


def leaver_tenure_by_department(spark: SparkSession, path: str) -> DataFrame:
    return tenure.leaver_tenure_by_department(tenure.leaver_tenure_years(_hired(spark, path)[1]))


def leaver_tenure_distribution(spark: SparkSession, path: str) -> DataFrame:
    return tenure.leaver_tenure_distribution(tenure.leaver_tenure_years(_hired(spark, path)[1]))


def departures_by_exit_year(spark: SparkSession, path: str) -> DataFrame:
    return tenure.departures_by_exit_year(leavers(spark, path))


# --- cohorts -----------------------------------------------------------------


def cohort_bands(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_bands(cohorts.cohort_banded(_hired(spark, path)[1]))


def rate_by_cohort_band(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.rate_by_cohort_band(_cohort_counted(spark, path))


def cohort_department_band_cells(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_department_band_cells(_cohort_counted(spark, path))


def rate_by_cohort_department_band(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.rate_by_cohort_department_band(cohort_department_band_cells(spark, path))


def rate_by_cohort(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.rate_by_cohort(_hired(spark, path)[1])


def rate_by_department_cohort(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.rate_by_department_cohort(_hired(spark, path)[1])


def cohort_band_edges(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_band_edges(_cohort_counted(spark, path))


def cohort_leaver_tenure_by_band(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_leaver_tenure_by_band(_hired(spark, path)[1])


def cohort_department_hotspots(spark: SparkSession, path: str) -> DataFrame:
    return cohorts.cohort_department_hotspots(rate_by_cohort_department_band(spark, path))


# --- findings ------------------------------------------------------------------


def company_rate_by_band(spark: SparkSession, path: str) -> DataFrame:
    return findings.company_rate_by_band(_band_counts(spark, path))


def company_rate_by_band_single_cut(spark: SparkSession, path: str) -> DataFrame:
    return findings.company_rate_by_band_single_cut(_snap(spark, path)[1])


def band_rate_steps(spark: SparkSession, path: str) -> DataFrame:
    return findings.band_rate_steps(company_rate_by_band(spark, path))


def department_rate_spread(spark: SparkSession, path: str) -> DataFrame:
    return findings.department_rate_spread(rate_by_department(spark, path))


def department_band_gap(spark: SparkSession, path: str) -> DataFrame:
    return findings.department_band_gap(_band_counts(spark, path))


def cohort_band_gap(spark: SparkSession, path: str) -> DataFrame:
    return findings.cohort_band_gap(cohorts.cohort_band_counts(_cohort_counted(spark, path)))


def cohort_department_band_gap(spark: SparkSession, path: str) -> DataFrame:
    return findings.cohort_department_band_gap(cohort_department_band_cells(spark, path))


def band_gap_consistency(spark: SparkSession, path: str) -> DataFrame:
    return findings.band_gap_consistency(department_band_gap(spark, path), cohort_band_gap(spark, path))


def severity_ranking(spark: SparkSession, path: str) -> DataFrame:
    return findings.severity_ranking(_band_counts(spark, path))


def volume_ranking(spark: SparkSession, path: str) -> DataFrame:
    return findings.volume_ranking(_band_counts(spark, path))


def leaver_tenure_band_gap(spark: SparkSession, path: str) -> DataFrame:
    return findings.leaver_tenure_band_gap(leaver_tenure_by_band(spark, path))


def cohort_band_rate_pivot(spark: SparkSession, path: str) -> DataFrame:
    return findings.cohort_band_rate_pivot(cohorts.cohort_band_counts(_cohort_counted(spark, path)))


# --- approximate -----------------------------------------------------------------


def approx_department_band_edges(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_department_band_edges(_snap(spark, path)[1])


def approx_company_rate_by_band(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_company_rate_by_band(_snap(spark, path)[1])


def rate_by_band_at_common_date(spark: SparkSession, path: str) -> DataFrame:
    """Quartile departure rates with everyone's pay read on the same 1 January, year by year."""
    t = load_hr_tables(spark, path)
    return common_date.rate_by_band_at_common_date(t.dept_emp, t.salaries, t.departments)


def pay_effect_at_equal_tenure(spark: SparkSession, path: str) -> DataFrame:
    return findings.pay_effect_at_equal_tenure(cohort_department_band_cells(spark, path))


def retention_by_starting_pay(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    people = retention.service_histories(t.employees, t.dept_emp, t.salaries, read_table(spark, path, "exits"))
    return retention.retention_by_starting_pay(people)


def workforce_movement_by_month(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return movement.workforce_movement_by_month(t.dept_emp, t.departments)


def departure_risk_next_year(spark: SparkSession, path: str) -> DataFrame:
    """Fits the model when called; the scores are lazy."""
    t = load_hr_tables(spark, path)
    return risk.departure_risk_next_year(t.employees, t.dept_emp, t.salaries)


def exit_reasons_by_band(spark: SparkSession, path: str) -> DataFrame:
    return exits.exit_reasons_by_band(_snap(spark, path)[1], read_table(spark, path, "exits"))


# --- data quality ------------------------------------------------------------------


def orphan_history_people(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return quality.orphan_history_people(t.dept_emp, t.salaries, t.employees)


def multi_row_snapshot_people(spark: SparkSession, path: str) -> DataFrame:
    return quality.multi_row_snapshot_people(_snap(spark, path)[1])


def open_pay_leavers(spark: SparkSession, path: str) -> DataFrame:
    return quality.open_pay_leavers(leavers(spark, path))


def unpaid_leavers(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return quality.unpaid_leavers(t.dept_emp, t.salaries)


def unpaid_current_staff(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return quality.unpaid_current_staff(t.dept_emp, t.salaries, t.departments)


def input_quality_report(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    return quality.input_quality_report(t.employees, t.departments, t.dept_emp, t.salaries)


def band_membership_agreement(spark: SparkSession, path: str) -> DataFrame:
    t, snap = _snap(spark, path)
    return agreement.band_membership_agreement(snap, t.employees)


def departure_drivers(spark: SparkSession, path: str) -> DataFrame:
    t, snap = _snap(spark, path)
    return drivers.departure_drivers(snap, t.employees)


def pay_trial_groups(spark: SparkSession, path: str) -> DataFrame:
    t, snap = _snap(spark, path)
    return trial.pay_trial_groups(snap, t.employees)


def exit_date_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    t = load_hr_tables(spark, path)
    left = snapshot.leavers(t.dept_emp, t.salaries, t.departments)
    return exits.exit_date_reconciliation(t.dept_emp, left, read_table(spark, path, "exits"))


# --- the whole study -------------------------------------------------------------


def attrition_study(spark: SparkSession, path: str) -> DataFrame:
    """Run every step, keep the shared results, and return rate and tenure per band."""
    return study.run_study(load_hr_tables(spark, path)).band_rate_and_tenure


def attrition_report_book(spark: SparkSession, path: str) -> DataFrame:
    """Keep each sorted report as ``sorted_<report>``, then number their lines in one table.

    The snapshot and the counts per hire year are built once for all reports that use them.
    """
    t, snap = _snap(spark, path)
    snap = written(snap, "snapshot")
    hired = written(snapshot.with_hire_date(snap, t.employees), "snapshot-hired")
    by_cohort = written(cohorts.people_per_cell(cohorts.cohort_counted(hired)), "cohort-counts")
    reports = {
        "rate_by_department_band": departments.rate_by_department_band(departments.department_band_counts(snap)),
        "leaver_tenure_by_band": tenure.leaver_tenure_by_band(hired),
        "rate_by_cohort_band": cohorts.rate_by_cohort_band(by_cohort),
        "rate_by_cohort_department_band": cohorts.rate_by_cohort_department_band(cohorts.cohort_department_band_cells(by_cohort)),
    }
    return report_book.report_book({name: report_book.publish(df, name) for name, df in reports.items()})


def snapshot_incremental_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Keep the extract's snapshot, apply the later deliveries and keep the result in its place."""
    t = load_hr_tables(spark, path)
    changes = [read_table(spark, path, name) for name in ("dept_emp_changes", "salary_changes")]
    kept = study.materialize_snapshot(t)
    refreshed = refresh.refresh_snapshot(kept, t.dept_emp, t.salaries, t.departments, *changes)
    return keep_result(refreshed, study.SNAPSHOT_VIEW)


# --- streaming -------------------------------------------------------------------


def streaming_department_rates(spark: SparkSession, path: str) -> DataFrame:
    """Stream the histories under ``path`` to completion and return the published rates.

    Progress, state and results go to a new folder under the session's
    ``spark.checkpoint.dir``.
    """
    from leavewise import streaming

    t = load_hr_tables(spark, path)
    run = streaming.new_run_folder(spark, "department-rates")
    return streaming.run_to_completion(spark, path, f"{run}/output", f"{run}/checkpoint", t.departments)
