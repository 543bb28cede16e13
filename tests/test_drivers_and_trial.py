"""What drives leaving, the draw of the pay trial, and the numbering that it uses. All people are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fixtures import OPEN
from leavewise.operators.numbering import numbered
from leavewise.plans.trial import pay_trial_groups

SNAPSHOT = "emp_no bigint, dept_name string, salary int, to_date date, departed_employees int"
EMPLOYEES = "emp_no bigint, hire_date date, gender string, birth_date date"


def made_up_company(people: int = 400):
    random = np.random.default_rng(3)
    snapshot, employees = [], []
    for k in range(people):
        dept, pay = ["Alpha", "Beta", ""][k % 3], int(random.integers(30, 90)) * 1000
        left = int(random.random() < (0.7 if pay < 50000 else 0.2))
        snapshot.append((k, dept, pay, dt.date(2000, 1, 1) if left else OPEN, left))
        born = None if k % 17 == 0 else dt.date(1950 + k % 25, 1, 1)
        employees.append((k, None if k % 50 == 0 else dt.date(1990 + k % 4, 5, 1), ["F", "m ", "\tM", None, " "][k % 5], born))
    return snapshot, employees


def test_one_of_each_pair_gets_the_raise(spark):
    staff = spark.range(1000, 17000).selectExpr(
        "id as emp_no", "concat('D', id % 3) as dept_name", "int(40000 + id * 7919 % 30000) as salary", "date'9999-01-01' as to_date", "0 as departed_employees"
    )
    employees = staff.selectExpr("emp_no", "make_date(int(1990 + emp_no % 5), 1, 1) as hire_date")
    found = pay_trial_groups(staff, employees).collect()
    pairs = defaultdict(list)
    for row in found:
        pairs[row.dept_name, row.hire_year, row.pair_no].append((row.salary, row.emp_no, row.trial_group))
    assert len(pairs) > 1900
    assert all(sorted(group for *_, group in pair) == ["control", "raise"] for pair in pairs.values())
    assert 0.44 < sum(min(pair)[2] == "raise" for pair in pairs.values()) / len(pairs) < 0.56


def test_trial_reads_the_snapshot_once_and_skips_odd_rows(spark):
    # Row 11 and 12 of Alpha's 44 are alike and lie on both sides of the lowest quartile's edge.
    low = [(90, None), (7, 500), (1, 1000), (1, 1000), (2, 2000), (2, 2100), (500, 2500), (3, 3000), (4, 4000), (5, 5000), (6, 6000), (6, 6000)]
    staff = [(k, "Alpha", pay, OPEN, int(k == 7)) for k, pay in low + [(k, 9000 + k) for k in range(100, 132)]]
    staff += [(k, None, k, OPEN, 0) for k in range(200, 212)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    snapshot = spark.createDataFrame(staff, SNAPSHOT).mapInArrow(counted, SNAPSHOT)
    employees = spark.createDataFrame([(k, None if k == 4 else dt.date(1990, 1, 1)) for k in {row[0] for row in staff}], "emp_no bigint, hire_date date")
    found = pay_trial_groups(snapshot, employees).collect()
    assert {(r.dept_name, r.pair_no, r.emp_no) for r in found} == {("Alpha", 1, 1), ("Alpha", 1, 3), ("Alpha", 2, 5), ("Alpha", 2, 6), (None, 1, 200), (None, 1, 201)}
    assert len(found) == 6 and read.value == len(staff)
    assert pay_trial_groups(snapshot.limit(0), employees).collect() == []


def test_rows_are_numbered_across_slices(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, null, 'a') as team", "id * 7919 % 1000 as pay")
        plain = F.row_number().over(Window.partitionBy("team").orderBy("pay", "id"))
        found = numbered(rows, ["team"], ["pay", "id"], "place", "size").withColumn("plain", plain).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(found) == 3000 and all(r.place == r.plain and r.size == (2000 if r.team else 1000) for r in found)
