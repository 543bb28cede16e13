"""Small HR tables built in the tests (all people and values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from leavewise.sources import HRTables, from_frames

OPEN = dt.date(9999, 1, 1)


def d(text: str) -> dt.date:
    return OPEN if text == "OPEN" else dt.date.fromisoformat(text)


# emp_no, hire_date, spells [(dept_no, to_date)], pay rows [(salary, to_date)]
EIGHT_PEOPLE = [
    (1, "1990-01-15", [("d001", "OPEN")], [(40000, "1995-01-15"), (50000, "OPEN")]),
    (2, "1990-03-01", [("d001", "1994-01-01"), ("d002", "OPEN")], [(60000, "OPEN")]),
    (3, "1990-06-15", [("d001", "1995-06-14")], [(45000, "1993-06-15"), (42000, "1995-06-14")]),
    (4, "1990-06-15", [("d001", "1993-01-01"), ("d002", "1995-06-15")], [(41000, "1995-06-15")]),
    (5, "1992-02-29", [("d001", "1993-02-28")], [(50000, "1993-02-28")]),
    (6, "1992-05-01", [("d001", "1994-05-01"), ("d002", "OPEN")], [(48000, "1994-05-01"), (55000, "OPEN")]),
    (7, "1992-07-01", [("d001", "OPEN")], [(65000, "OPEN")]),
    (8, "1992-08-01", [("d001", "OPEN")], [(70000, "OPEN")]),
]

IRREGULAR_PEOPLE = [
    (91, "1992-08-01", [("d001", "OPEN")], [(51000, "1996-01-01")]),
    (92, "1992-08-01", [("d001", "1996-01-01")], [(52000, "OPEN")]),
    (93, "1992-08-01", [("d001", "1996-01-01")], []),
    (94, "1992-08-01", [("d001", "OPEN"), ("d002", "OPEN")], [(54000, "OPEN")]),
    (95, None, [("d002", "OPEN")], [(56000, "OPEN")]),
    (96, "1992-08-01", [("d001", "1996-01-01"), ("d002", "1996-01-01")], [(46000, "1996-01-01"), (47000, "1996-01-01")]),
    (97, "1992-08-01", [("d001", "1994-01-01"), ("d999", "1996-01-01")], [(43000, "1996-01-01")]),
]

DEPARTMENTS = [("d001", "Alpha"), ("d002", "Beta"), ("d003", "Gamma")]


def build_tables(spark: SparkSession, people) -> HRTables:
    """HR tables for ``people``; a NULL hire date means the person is not in ``employees``."""
    employees, spells, pay = [], [], []
    for emp_no, hire, spell_rows, pay_rows in people:
        if hire is not None:
            employees.append((emp_no, d(hire)))
        start = d(hire) if hire else dt.date(1990, 1, 1)
        for i, (dept_no, end) in enumerate(spell_rows):
            spells.append((emp_no, dept_no, start + dt.timedelta(days=i), d(end)))
        for i, (salary, end) in enumerate(pay_rows):
            pay.append((emp_no, salary, start + dt.timedelta(days=i), d(end)))
    return from_frames(
        spark.createDataFrame(employees, "emp_no bigint, hire_date date"),
        spark.createDataFrame(DEPARTMENTS, "dept_no string, dept_name string"),
        spark.createDataFrame(spells, "emp_no bigint, dept_no string, from_date date, to_date date"),
        spark.createDataFrame(pay, "emp_no bigint, salary int, from_date date, to_date date"),
    )
