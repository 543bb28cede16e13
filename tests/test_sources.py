"""Loading the HR tables checks their schemas and counts every row."""

from __future__ import annotations

import pytest

from leavewise import jobs
from leavewise.sources import SchemaMismatch, check_schema, load_hr_tables


def test_counts_four_tables(spark, sf0001):
    got = {r.table_name: r.row_count for r in jobs.hr_table_counts(spark, sf0001).collect()}
    tables = load_hr_tables(spark, sf0001)
    assert set(got) == {"employees", "departments", "dept_emp", "salaries"}
    assert got["salaries"] == tables.salaries.count()


def test_missing_column_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "d001")], "emp_no bigint, dept_no string")
    with pytest.raises(SchemaMismatch, match="dept_emp.*to_date"):
        check_schema(df, "dept_emp")


def test_wrong_type_is_rejected(spark):
    df = spark.createDataFrame([(1, "x", None)], "emp_no bigint, salary string, to_date date")
    with pytest.raises(SchemaMismatch, match="salaries.*salary is string"):
        check_schema(df, "salaries")


def test_extra_columns_are_ignored(spark):
    df = spark.createDataFrame([(1, None, "n")], "emp_no bigint, hire_date date, note string")
    assert check_schema(df, "employees") is df
