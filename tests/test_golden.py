"""Hand-checked results on an eight-person company and on irregular people."""

from __future__ import annotations

import pytest

from fixtures import EIGHT_PEOPLE, IRREGULAR_PEOPLE, OPEN, build_tables, d
from leavewise.plans import cohorts, departments, findings, report_book, snapshot, tenure


@pytest.fixture(scope="module")
def eight(spark):
    return build_tables(spark, EIGHT_PEOPLE)


@pytest.fixture(scope="module")
def irregular(spark):
    return build_tables(spark, EIGHT_PEOPLE + IRREGULAR_PEOPLE)


def _snap(t):
    return snapshot.workforce_snapshot(t.dept_emp, t.salaries, t.departments)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_snapshot_of_eight_people(eight):
    got = _rows(_snap(eight), "emp_no", "dept_name", "salary", "to_date", "departed_employees")
    assert got == [
        (1, "Alpha", 50000, OPEN, 0),
        (2, "Beta", 60000, OPEN, 0),
        (3, "Alpha", 42000, d("1995-06-14"), 1),
        (4, "Beta", 41000, d("1995-06-15"), 1),
        (5, "Alpha", 50000, d("1993-02-28"), 1),
        (6, "Beta", 55000, OPEN, 0),
        (7, "Alpha", 65000, OPEN, 0),
        (8, "Alpha", 70000, OPEN, 0),
    ]


def test_department_rates(eight):
    got = _rows(departments.rate_by_department(_snap(eight)), "dept_name", "departed_employees", "total_employees", "departure_rate")
    assert got == [("Alpha", 2, 5, 40.0), ("Beta", 1, 3, 33.33)]


def test_bands_rates_and_tenure(eight):
    snap = _snap(eight)
    counts = departments.department_band_counts(snap)
    by_band = tenure.leaver_tenure_by_band(snapshot.with_hire_date(snap, eight.employees))
    joined = counts.join(by_band, ["dept_name", "salary_bucket"])
    got = _rows(joined, "dept_name", "salary_bucket", "departed_employees_count", "total_employees", "departed_rate", "average_tenure")
    assert got == [
        ("Alpha", 1, 1, 2, 50.0, 4.0),
        ("Alpha", 2, 1, 1, 100.0, 0.0),
        ("Alpha", 3, 0, 1, 0.0, None),
        ("Alpha", 4, 0, 1, 0.0, None),
        ("Beta", 1, 1, 1, 100.0, 5.0),
        ("Beta", 2, 0, 1, 0.0, None),
        ("Beta", 3, 0, 1, 0.0, None),
    ]
    members = _rows(departments.department_bands(snap), "emp_no", "salary_bucket")
    assert members == [(1, 1), (2, 3), (3, 1), (4, 1), (5, 2), (6, 2), (7, 3), (8, 4)]


def test_cohorts_and_floor(eight):
    hired = snapshot.with_hire_date(_snap(eight), eight.employees)
    banded = cohorts.cohort_banded(hired)
    rates = _rows(cohorts.cohort_band_counts(banded), "hire_year", "salary_bucket", "total_employees", "pct_of_departed_employees")
    assert rates == [
        (1990, 1, 1, 100.0), (1990, 2, 1, 100.0), (1990, 3, 1, 0.0), (1990, 4, 1, 0.0),
        (1992, 1, 1, 100.0), (1992, 2, 1, 0.0), (1992, 3, 1, 0.0), (1992, 4, 1, 0.0),
    ]
    cells = cohorts.cohort_department_band_cells(banded)
    assert cohorts.rate_by_cohort_department_band(cells).count() == 0
    kept = _rows(cohorts.rate_by_cohort_department_band(cells, leaver_floor=0), "hire_year", "dept_name", "salary_category")
    assert kept == [
        (1990, "Alpha", "Q2 - lower middle 25%"),
        (1990, "Beta", "Q1 - bottom 25% (lowest paid)"),
        (1992, "Alpha", "Q1 - bottom 25% (lowest paid)"),
    ]


def test_irregular_snapshot(irregular):
    got = [r for r in _rows(_snap(irregular), "emp_no", "dept_name", "salary", "to_date", "departed_employees") if r[0] > 90]
    assert got == [
        (92, "Alpha", 52000, OPEN, 1),
        (94, "Alpha", 54000, OPEN, 0),
        (94, "Beta", 54000, OPEN, 0),
        (95, "Beta", 56000, OPEN, 0),
        (96, "Alpha", 47000, d("1996-01-01"), 1),
        (97, "Alpha", 43000, d("1996-01-01"), 1),
    ]


def test_irregular_tenure_and_missing_people(irregular):
    hired = snapshot.with_hire_date(_snap(irregular), irregular.employees)
    years = dict(_rows(tenure.leaver_tenure_years(hired), "emp_no", "tenure_years"))
    assert years[92] == 8006 and years[3] == 4 and years[4] == 5 and years[5] == 0
    assert 95 not in {r.emp_no for r in hired.collect()}
    assert 95 not in {r.emp_no for r in cohorts.cohort_bands(cohorts.cohort_banded(hired)).collect()}


def test_empty_department_has_no_row(eight):
    snap = _snap(eight)
    assert "Gamma" not in {r.dept_name for r in departments.rate_by_department(snap).collect()}
    assert _rows(departments.empty_departments(eight.departments, snap), "dept_no", "dept_name") == [("d003", "Gamma")]


def test_findings_worked_by_hand(eight):
    snap = _snap(eight)
    counts = departments.department_band_counts(snap)
    pooled = findings.company_rate_by_band(counts)
    assert _rows(pooled, "salary_bucket", "departed_employees_count", "total_employees", "departed_rate") == [
        (1, 2, 3, 66.67), (2, 1, 2, 50.0), (3, 0, 2, 0.0), (4, 0, 1, 0.0)
    ]
    steps = {r.salary_bucket: r.drop_from_previous for r in findings.band_rate_steps(pooled).collect()}
    assert steps == {1: None, 2: 16.67, 3: 50.0, 4: 0.0}
    # One cut over all eight: people 4 and 3, then 5 and 1 (equal pay, lower id first), then 6, 2, 7 and 8.
    single = findings.company_rate_by_band_single_cut(snap)
    assert _rows(single, "salary_bucket", "departed_rate", "total_employees") == [(1, 100.0, 2), (2, 50.0, 2), (3, 0.0, 2), (4, 0.0, 2)]
    spread = findings.department_rate_spread(departments.rate_by_department(snap))
    assert _rows(spread, "min_rate", "max_rate", "spread") == [(33.33, 40.0, 6.67)]
    assert _rows(findings.severity_ranking(counts), "severity_rank", "dept_name", "departed_rate") == [(1, "Beta", 100.0), (2, "Alpha", 50.0)]
    volume = findings.volume_ranking(counts)
    assert _rows(volume, "volume_rank", "dept_name", "low_paid_leavers", "share_pct", "cumulative_share_pct") == [
        (1, "Alpha", 1, 33.33, 33.33), (2, "Beta", 1, 33.33, 66.67)
    ]


def test_gaps_worked_by_hand(eight):
    snap = _snap(eight)
    by_department = findings.department_band_gap(departments.department_band_counts(snap))
    assert _rows(by_department, "dept_name", "bottom_rate", "top_rate", "gap", "bottom_is_higher") == [
        ("Alpha", 50.0, 0.0, 50.0, True), ("Beta", 100.0, None, None, None)
    ]
    hired = snapshot.with_hire_date(snap, eight.employees)
    by_year = findings.cohort_band_gap(cohorts.cohort_band_counts(cohorts.cohort_counted(hired)))
    assert _rows(by_year, "hire_year", "gap", "bottom_is_higher") == [(1990, 100.0, True), (1992, 100.0, True)]
    consistency = findings.band_gap_consistency(by_department, by_year)
    assert _rows(consistency, "dimension", "group_count", "comparable_count", "holding_count") == [("cohort", 2, 2, 2), ("department", 2, 1, 1)]


def test_published_reports_are_read_in_order(spark, eight):
    snap = _snap(eight)
    counts = departments.department_band_counts(snap)
    report_book.publish(departments.rate_by_department_band(counts).repartition(5, "salary_category"), "rate_by_department_band")
    read = spark.table("sorted_rate_by_department_band")
    assert len(read.inputFiles()) > 1
    assert [(r.dept_name, r.salary_category[:2]) for r in read.collect()] == [
        ("Alpha", "Q2"), ("Beta", "Q1"), ("Alpha", "Q1"), ("Alpha", "Q3"), ("Alpha", "Q4"), ("Beta", "Q2"), ("Beta", "Q3")
    ]
    by_band = tenure.leaver_tenure_by_band(snapshot.with_hire_date(snap, eight.employees))
    report_book.publish(by_band.repartition(5, "dept_name", "salary_bucket"), "leaver_tenure_by_band")
    read = [(r.salary_bucket, r.dept_name) for r in spark.table("sorted_leaver_tenure_by_band").collect()]
    assert read == sorted(read) and len(read) == 7
