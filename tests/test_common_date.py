"""Quartile rates with pay read on each 1 January, checked by hand on a few made-up people."""

from __future__ import annotations

import pytest

from fixtures import DEPARTMENTS, d
from leavewise.plans import common_date
from leavewise.sources import from_frames

# emp_no, dept_no, from_date, to_date (all made up)
SPELLS = [
    (1, "d001", "2000-01-01", "OPEN"),  # starts on a measurement date: counted that year
    (2, "d001", "1999-03-01", "2001-06-30"),  # leaves in 2001, not within the 2000 year
    (3, "d999", "2000-01-01", "OPEN"),  # code names no department: never counted
    (4, "d001", "2000-05-01", "OPEN"),  # only pay row has no end: covers no date
    (5, "d001", "2000-06-01", "OPEN"),
    (6, "d001", "2003-02-01", "OPEN"),  # the last change of a spell: 2002 is the last year observed to its end
]

# emp_no, salary, from_date, to_date (to_date None is a NULL end)
PAY = [
    (1, 100, "2000-01-01", "2001-01-01"),  # ends on 2001-01-01, which it does not cover
    (1, 110, "2001-01-01", "OPEN"),
    (2, 50, "1999-03-01", "2001-06-30"),
    (3, 90, "2002-06-01", "OPEN"),  # code 999 names no department
    (4, 80, "2000-05-01", None),
    (5, 70, "2000-06-01", "OPEN"),
    (5, 60, "2000-09-01", "OPEN"),  # overlapping open rows: the later start wins
]


@pytest.fixture(scope="module")
def tables(spark):
    return from_frames(
        spark.createDataFrame([(e, d("1999-01-01")) for e in range(1, 6)], "emp_no bigint, hire_date date"),
        spark.createDataFrame(DEPARTMENTS, "dept_no string, dept_name string"),
        spark.createDataFrame(
            [(e, c, d(f), d(t)) for e, c, f, t in SPELLS],
            "emp_no bigint, dept_no string, from_date date, to_date date",
        ),
        spark.createDataFrame(
            [(e, s, d(f), d(t) if t else None) for e, s, f, t in PAY],
            "emp_no bigint, salary int, from_date date, to_date date",
        ),
    )


def test_staff_on_each_date(tables):
    staff = common_date.staff_on_dates(tables.dept_emp, tables.salaries, tables.departments)
    cols = ["measure_year", "emp_no", "dept_name", "salary", "departed_employees"]
    got = sorted(tuple(r) for r in staff.select(*cols).collect())
    assert got == [
        (2000, 1, "Alpha", 100, 0),
        (2000, 2, "Alpha", 50, 0),
        (2001, 1, "Alpha", 110, 0),
        (2001, 2, "Alpha", 50, 1),
        (2001, 5, "Alpha", 60, 0),
        (2002, 1, "Alpha", 110, 0),
        (2002, 5, "Alpha", 60, 0),
    ]


def test_rates_per_date_and_band(tables):
    out = common_date.rate_by_band_at_common_date(
        tables.dept_emp, tables.salaries, tables.departments
    )
    assert out.columns == common_date.COMMON_DATE_COLUMNS
    got = sorted(
        (r.measure_date, r.salary_bucket, r.departed_employees_count, r.total_employees, r.departed_rate)
        for r in out.collect()
    )
    assert got == [
        (d("2000-01-01"), 1, 0, 1, 0.0),
        (d("2000-01-01"), 2, 0, 1, 0.0),
        (d("2001-01-01"), 1, 1, 1, 100.0),
        (d("2001-01-01"), 2, 0, 1, 0.0),
        (d("2001-01-01"), 3, 0, 1, 0.0),
        (d("2002-01-01"), 1, 0, 1, 0.0),
        (d("2002-01-01"), 2, 0, 1, 0.0),
    ]


def test_no_pay_rows_measures_nothing(spark, tables):
    empty_pay = spark.createDataFrame([], tables.salaries.schema)
    staff = common_date.staff_on_dates(tables.dept_emp, empty_pay, tables.departments)
    assert staff.count() == 0


def test_scheduled_raise_adds_no_year(spark, tables):
    """A raise that starts years after the last recorded exit says nothing about who leaves then."""
    raise_ = spark.createDataFrame([(1, 200, d("2006-12-01"), d("OPEN"))], tables.salaries.schema)
    staff = common_date.staff_on_dates(tables.dept_emp, tables.salaries.unionByName(raise_), tables.departments)
    assert {r.measure_year for r in staff.collect()} == {2000, 2001, 2002}
