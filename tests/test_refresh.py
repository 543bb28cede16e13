"""A small history with later deliveries: the refreshed snapshot is the one built from the merged history."""

from __future__ import annotations

import datetime as dt

from leavewise.functions import OPEN_DATE
from leavewise.plans.refresh import refresh_snapshot
from leavewise.plans.snapshot import workforce_snapshot

START, END = dt.date(2000, 1, 1), dt.date(2004, 5, 1)
SPELL = "emp_no bigint, dept_no string, from_date date, to_date date"
PAY = "emp_no bigint, salary int, from_date date, to_date date"


def test_hire_correction_return_and_second_delivery(spark):
    departments = spark.createDataFrame([("d1", "Sales"), ("d2", "Support")], "dept_no string, dept_name string")
    # Person 1 stays, 2 has left, 3 gets a corrected salary, 4 is moved by a corrected code.
    spells = [(1, "d1", START, OPEN_DATE), (2, "d1", START, END), (3, "d2", START, OPEN_DATE), (4, "d1", START, OPEN_DATE)]
    pay = [(1, 10, START, OPEN_DATE), (2, 20, START, END), (3, 30, START, OPEN_DATE), (4, 40, START, OPEN_DATE)]
    dept_emp, salaries = spark.createDataFrame(spells, SPELL), spark.createDataFrame(pay, PAY)
    later = dt.date(2005, 4, 1)
    new_spells = [
        (2, "d2", later, OPEN_DATE, 1),  # returns
        (4, "d1", START, later, 1),  # leaves, says the first delivery
        (4, "d2", START, OPEN_DATE, 2),  # stays in another department, says the second
        (5, "d1", later, OPEN_DATE, 1),  # is hired
    ]
    new_pay = [(2, 25, later, OPEN_DATE, 1), (3, 33, START, OPEN_DATE, 1), (5, 50, later, OPEN_DATE, 3)]
    refreshed = refresh_snapshot(
        workforce_snapshot(dept_emp, salaries, departments),
        dept_emp,
        salaries,
        departments,
        spark.createDataFrame(new_spells, SPELL + ", batch_no bigint"),
        spark.createDataFrame(new_pay, PAY + ", batch_no bigint"),
    )
    got = sorted((r.emp_no, r.dept_name, r.salary, r.departed_employees) for r in refreshed.collect())
    assert got == [(1, "Sales", 10, 0), (2, "Support", 25, 0), (3, "Support", 33, 0), (4, "Support", 40, 0), (5, "Sales", 50, 0)]
