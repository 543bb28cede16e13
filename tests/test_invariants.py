"""Laws that tie the reports together, on the odd-rows tables."""

from __future__ import annotations

from collections import Counter

from compare import multiset
from leavewise import jobs
from leavewise.plans import cohorts, departments, snapshot
from leavewise.sources import from_frames, load_hr_tables


def test_counts_add_up(spark, odd):
    rates = {r.dept_name: r for r in jobs.rate_by_department(spark, odd).collect()}
    for r in rates.values():
        assert r.departed_employees + r.current_employees == r.total_employees
    per_band = Counter()
    per_band_leavers = Counter()
    band_sizes = {}
    for r in jobs.department_band_counts(spark, odd).collect():
        per_band[r.dept_name] += r.total_employees
        per_band_leavers[r.dept_name] += r.departed_employees_count
        band_sizes.setdefault(r.dept_name, []).append(r.total_employees)
    assert per_band == Counter({k: v.total_employees for k, v in rates.items()})
    assert per_band_leavers == Counter({k: v.departed_employees for k, v in rates.items()})
    for sizes in band_sizes.values():
        assert max(sizes) - min(sizes) <= 1
    company = jobs.company_departure_rate(spark, odd).collect()[0]
    assert company.total_employees == sum(r.total_employees for r in rates.values())


def test_cells_without_floor_sum_to_cohort_bands(spark, odd):
    cells = jobs.cohort_department_band_cells(spark, odd).collect()
    summed = Counter()
    for r in cells:
        summed[(r.hire_year, r.salary_bucket)] += r.total_employees
    hired = snapshot.with_hire_date(jobs.workforce_snapshot(spark, odd), load_hr_tables(spark, odd).employees)
    bands = {(r.hire_year, r.salary_bucket): r.total_employees for r in cohorts.cohort_band_counts(cohorts.cohort_banded(hired)).collect()}
    assert summed == Counter(bands)
    floored = jobs.rate_by_cohort_department_band(spark, odd).collect()
    assert len(floored) == sum(1 for r in cells if r.departed_employees_count > 30)


def test_repartitioned_input_changes_nothing(spark, odd):
    t = load_hr_tables(spark, odd)
    shuffled = from_frames(
        t.employees.repartition(7), t.departments.repartition(3), t.dept_emp.repartition(11), t.salaries.repartition(13)
    )
    snap = snapshot.workforce_snapshot(shuffled.dept_emp, shuffled.salaries, shuffled.departments)
    got = multiset(departments.department_band_counts(snap).collect())
    assert got == multiset(jobs.department_band_counts(spark, odd).collect())


def test_rankings_are_ordered(spark, odd):
    sev = jobs.severity_ranking(spark, odd).collect()
    assert [r.severity_rank for r in sev] == [1, 2, 3]
    assert all(a.departed_rate >= b.departed_rate for a, b in zip(sev, sev[1:]))
    vol = sorted(jobs.volume_ranking(spark, odd).collect(), key=lambda r: r.volume_rank)
    assert vol[0].low_paid_leavers >= vol[1].low_paid_leavers
    assert vol[1].cumulative_share_pct >= vol[0].share_pct
    hot = sorted(jobs.cohort_department_hotspots(spark, odd).collect(), key=lambda r: r.hotspot_rank)
    assert all(a.pct_of_departed_employees >= b.pct_of_departed_employees for a, b in zip(hot, hot[1:]))
