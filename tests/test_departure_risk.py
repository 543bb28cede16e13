"""Ranking quality of the departure risks, and that later rows have no part in them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leavewise import jobs
from leavewise.plans.risk import departure_risk_next_year
from leavewise.sources import load_hr_tables


def _ranked_right(rows) -> float:
    """Share of leaver-stayer pairs in which the leaver has the higher risk; equal risks count half."""
    leavers = [r.risk for r in rows if r.departed_employees]
    stayers = [r.risk for r in rows if not r.departed_employees]
    right = sum((a > b) + (a == b) / 2 for a in leavers for b in stayers)
    return right / (len(leavers) * len(stayers))


def test_leavers_rank_above_stayers(spark, sf001):
    rows = jobs.departure_risk_next_year(spark, sf001).collect()
    assert len({r.emp_no for r in rows}) == len(rows)
    assert all(0 <= r.risk <= 1 for r in rows)
    assert _ranked_right(rows) > 0.8


def test_later_rows_have_no_influence(spark, sf0001):
    t = load_hr_tables(spark, sf0001)
    day = F.lit(dt.date(2004, 3, 31))
    known = [
        df.where(F.col("from_date") <= day).withColumn(
            "to_date", F.when(F.col("to_date") > day, F.lit(dt.date(9999, 1, 1))).otherwise(F.col("to_date"))
        )
        for df in (t.dept_emp, t.salaries)
    ]
    full = {r.emp_no: r.risk for r in departure_risk_next_year(t.employees, t.dept_emp, t.salaries).collect()}
    cut = {r.emp_no: r.risk for r in departure_risk_next_year(t.employees, *known).collect()}
    assert full.keys() == cut.keys()
    assert all(abs(full[k] - cut[k]) < 1e-9 for k in full)


def test_nobody_to_learn_from(spark, sf0001):
    t = load_hr_tables(spark, sf0001)
    recent = t.dept_emp.where(F.col("from_date") > F.lit(dt.date(2003, 3, 31)))
    rows = departure_risk_next_year(t.employees, recent, t.salaries, past_years=1).collect()
    assert rows and {r.risk for r in rows} == {0.5}
