"""Department-level reports over the snapshot: rates, bands, head counts and shares.

Reports group by department *name*, compared exactly, so two codes with one name
merge and a department with nobody has no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions import band_label, pct_half_up
from leavewise.operators import departure_counts, people_in
from leavewise.plans.banding import salary_band_counts, salary_bands


def rate_by_department(snapshot: DataFrame) -> DataFrame:
    """Leavers, current staff, total and percent departed per department name."""
    counts = departure_counts(snapshot, ["dept_name"])
    return counts.withColumn("departure_rate", pct_half_up("departed_employees", "total_employees"))


def company_departure_rate(snapshot: DataFrame) -> DataFrame:
    """The same four figures over the whole snapshot, in one row."""
    counts = departure_counts(snapshot, [])
    return counts.withColumn("departure_rate", pct_half_up("departed_employees", "total_employees"))


def department_bands(snapshot: DataFrame) -> DataFrame:
    """Each snapshot row with its salary quartile within its department."""
    return salary_bands(snapshot, ["dept_name"])


def department_counted(snapshot: DataFrame) -> DataFrame:
    """People per department, quartile, salary and whether they left."""
    return salary_band_counts(snapshot, ["dept_name"], ["departed_employees"])


def band_cell_counts(banded: DataFrame, keys: list[str], rate: str = "departed_rate") -> DataFrame:
    """Leavers, size and rate per band cell of an already banded frame."""
    counts = departure_counts(
        banded, keys, departed="departed_employees_count", current="", total="total_employees"
    )
    return counts.withColumn(rate, pct_half_up("departed_employees_count", "total_employees"))


def department_band_counts(snapshot: DataFrame) -> DataFrame:
    """Leavers, size and departure rate per department and numeric quartile."""
    return band_cell_counts(department_counted(snapshot), ["dept_name", "salary_bucket"]).select(
        "dept_name", "salary_bucket", "departed_employees_count", "total_employees", "departed_rate"
    )


def rate_by_department_band(band_counts: DataFrame) -> DataFrame:
    """Department band counts with the quartile shown by its label."""
    return band_counts.select(
        "dept_name",
        band_label("salary_bucket").alias("salary_category"),
        "departed_employees_count",
        "total_employees",
        "departed_rate",
    )


def department_band_edges(banded: DataFrame) -> DataFrame:
    """Size and salary range of each quartile within each department."""
    return banded.groupBy("dept_name", "salary_bucket").agg(
        F.sum(people_in(banded)).alias("people"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def department_band_rate_pivot(band_counts: DataFrame) -> DataFrame:
    """One row per department with the rate of each quartile side by side."""
    return band_counts.groupBy("dept_name").agg(
        F.sum("total_employees").alias("people"),
        *[
            F.max(F.when(F.col("salary_bucket") == b, F.col("departed_rate"))).alias(f"rate_q{b}")
            for b in (1, 2, 3, 4)
        ],
    )


def department_current_headcount(snapshot: DataFrame) -> DataFrame:
    """Current staff per department, as snapshot rows and as distinct people.

    Distinct people are counted after a (department, person) pre-aggregation, so
    the distinct count never collects one department's ids in one task.
    """
    current = snapshot.where(F.col("departed_employees") == 0)
    per_person = current.groupBy("dept_name", "emp_no").agg(F.count(F.lit(1)).alias("rows"))
    return per_person.groupBy("dept_name").agg(
        F.sum("rows").alias("current_rows"),
        F.count(F.lit(1)).alias("current_people"),
    )


def leaver_share_by_department(snapshot: DataFrame) -> DataFrame:
    """Each department's leavers and their share of all leavers."""
    counts = snapshot.where(F.col("departed_employees") == 1).groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("leavers")
    )
    total = F.sum("leavers").over(Window.partitionBy())
    return counts.withColumn("share_pct", pct_half_up(F.col("leavers"), total))


def shared_department_names(departments: DataFrame) -> DataFrame:
    """Department names (exact) held by more than one code."""
    return (
        departments.groupBy("dept_name")
        .agg(F.count(F.lit(1)).alias("code_count"))
        .where(F.col("code_count") > 1)
    )


def empty_departments(departments: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Departments whose name appears in no snapshot row, so no report shows them."""
    present = snapshot.select("dept_name").distinct()
    return departments.join(present, "dept_name", "left_anti").select("dept_no", "dept_name")
