"""Approximate quartiles stay within their stated error of the exact ones."""

from __future__ import annotations

from collections import defaultdict

from leavewise import jobs


def test_department_edges_within_one_percent(spark, sf001):
    snap = jobs.workforce_snapshot(spark, sf001).collect()
    salaries = defaultdict(list)
    for r in snap:
        if r.salary is not None:
            salaries[r.dept_name].append(r.salary)
    for row in jobs.approx_department_band_edges(spark, sf001).collect():
        values = salaries[row.dept_name]
        n = len(values)
        assert row.people == n
        assert row.p25 <= row.p50 <= row.p75
        for k, p in ((25, row.p25), (50, row.p50), (75, row.p75)):
            assert p in values
            below = sum(v < p for v in values)
            at_or_below = sum(v <= p for v in values)
            assert below <= k / 100 * n + 0.01 * n
            assert at_or_below >= k / 100 * n - 0.01 * n


def test_company_bands_within_one_percent_of_exact(spark, sf001):
    exact = {r.salary_bucket: r for r in jobs.company_rate_by_band_single_cut(spark, sf001).collect()}
    approx = {r.salary_bucket: r for r in jobs.approx_company_rate_by_band(spark, sf001).collect()}
    n = sum(r.total_employees for r in exact.values())
    assert sum(r.total_employees for r in approx.values()) == n
    for band, row in approx.items():
        assert abs(row.total_employees - exact[band].total_employees) <= 0.01 * n
        assert abs(row.departed_employees_count - exact[band].departed_employees_count) <= 0.01 * n


def test_equal_salaries_share_a_band(spark):
    from leavewise.plans.approx import approx_company_rate_by_band

    rows = [(k, "Alpha", 50_000 + 1_000 * (k // 100), k % 2) for k in range(400)]
    snap = spark.createDataFrame(rows, "emp_no bigint, dept_name string, salary int, departed_employees int")
    assert sorted(r.total_employees for r in approx_company_rate_by_band(snap).collect()) == [100] * 4
