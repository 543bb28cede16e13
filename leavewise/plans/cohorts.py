"""Hire-year cohorts: quartiles cut within each hire year.

Comparing pay bands inside one hire year holds the start date constant, so a
higher departure rate in the lowest band is not just "newer people leave more".
Quartiles are cut per hire year across all departments; the department
breakdown then groups those same bands, it does not re-cut them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions import band_label, pct_half_up
from leavewise.operators import departure_counts, people_in
from leavewise.plans.banding import salary_band_counts, salary_bands
from leavewise.plans.tenure import _finish_mean, _leaver_mean, with_tenure

#: Cells with this many leavers or fewer are too small to read.
LEAVER_FLOOR = 30


def with_hire_year(snapshot_hired: DataFrame) -> DataFrame:
    return snapshot_hired.withColumn("hire_year", F.year("hire_date"))


def cohort_counted(snapshot_hired: DataFrame) -> DataFrame:
    """People per hire year, hire-year quartile, salary, department and whether they left."""
    return salary_band_counts(with_hire_year(snapshot_hired), ["hire_year"], ["dept_name", "departed_employees"])


def people_per_cell(counted: DataFrame) -> DataFrame:
    """:func:`cohort_counted` without salaries: a small table from which every cohort rate can be added up."""
    return counted.groupBy("hire_year", "dept_name", "salary_bucket", "departed_employees").agg(F.sum("people").alias("people"))


def cohort_banded(snapshot_hired: DataFrame) -> DataFrame:
    """All snapshot columns plus ``hire_year`` and the hire-year quartile."""
    return salary_bands(with_hire_year(snapshot_hired), ["hire_year"])


def cohort_bands(banded: DataFrame) -> DataFrame:
    return banded.select("emp_no", "dept_name", "salary", "departed_employees", "hire_year", "salary_bucket")


def _cohort_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    counts = departure_counts(
        df, keys, departed="departed_employees_count", current="current_employees_count", total="total_employees"
    )
    return counts.withColumn(
        "pct_of_departed_employees", pct_half_up("departed_employees_count", "total_employees")
    )


def rate_by_cohort_band(banded: DataFrame) -> DataFrame:
    """Departure rate per hire year and labelled hire-year quartile."""
    return _cohort_counts(banded, ["hire_year", "salary_bucket"]).select(
        "hire_year",
        band_label("salary_bucket").alias("salary_category"),
        "departed_employees_count",
        "current_employees_count",
        "total_employees",
        "pct_of_departed_employees",
    )


def cohort_band_counts(banded: DataFrame) -> DataFrame:
    """As :func:`rate_by_cohort_band` with the numeric band (used by the gap report)."""
    return _cohort_counts(banded, ["hire_year", "salary_bucket"])


def cohort_department_band_cells(banded: DataFrame) -> DataFrame:
    """Every hire year x department x hire-year quartile cell, no floor."""
    return _cohort_counts(banded, ["hire_year", "dept_name", "salary_bucket"]).select(
        "hire_year",
        "dept_name",
        "salary_bucket",
        "departed_employees_count",
        "current_employees_count",
        "total_employees",
        "pct_of_departed_employees",
    )


def rate_by_cohort_department_band(cells: DataFrame, leaver_floor: int = LEAVER_FLOOR) -> DataFrame:
    """Cells with strictly more than ``leaver_floor`` leavers, quartile labelled."""
    return cells.where(F.col("departed_employees_count") > leaver_floor).select(
        "hire_year",
        "dept_name",
        band_label("salary_bucket").alias("salary_category"),
        "departed_employees_count",
        "current_employees_count",
        "total_employees",
        "pct_of_departed_employees",
    )


def rate_by_cohort(snapshot_hired: DataFrame) -> DataFrame:
    """Departure rate per hire year, all pay levels together."""
    return _cohort_counts(with_hire_year(snapshot_hired), ["hire_year"])


def rate_by_department_cohort(snapshot_hired: DataFrame) -> DataFrame:
    """Departure rate per department and hire year."""
    return _cohort_counts(with_hire_year(snapshot_hired), ["dept_name", "hire_year"])


def cohort_band_edges(banded: DataFrame) -> DataFrame:
    """Size and salary range of each hire-year quartile."""
    return banded.groupBy("hire_year", "salary_bucket").agg(
        F.sum(people_in(banded)).alias("people"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def cohort_leaver_tenure_by_band(snapshot_hired: DataFrame) -> DataFrame:
    """Leavers and their mean tenure per hire year and hire-year quartile."""
    banded = salary_band_counts(
        with_tenure(with_hire_year(snapshot_hired)), ["hire_year"], ["departed_employees", "tenure_years"]
    )
    cells = banded.groupBy("hire_year", "salary_bucket").agg(
        F.coalesce(F.sum(F.when(F.col("departed_employees") == 1, F.col("people"))), F.lit(0)).alias("leavers"), *_leaver_mean()
    )
    return _finish_mean(cells).select("hire_year", "salary_bucket", "leavers", "average_tenure")


def cohort_department_hotspots(floored: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` floored cells with the highest departure rates, ranked from 1.

    The input is already reduced to a few cells per hire year and department, so
    the ranking window runs over a small table.
    """
    order = [
        F.col("pct_of_departed_employees").desc(),
        F.col("hire_year").asc_nulls_last(),
        F.col("dept_name").asc(),
        F.col("salary_category").asc(),
    ]
    ranked = floored.withColumn("hotspot_rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("hotspot_rank") <= top).select(
        "hotspot_rank",
        "hire_year",
        "dept_name",
        "salary_category",
        "departed_employees_count",
        "total_employees",
        "pct_of_departed_employees",
    )
