"""Departure rate per pay quartile with everyone's pay measured on the same date.

The snapshot measures leavers' pay at exit and stayers' pay at the latest date,
so part of the low-pay effect may only reflect when pay was read. This report
removes that difference. It takes 1 January of every year that the assignment
history covers to its end as a measurement date. On each date
it counts the people who hold both a known department spell and a pay row that
cover the date. It cuts their pay into quartiles within each department, pools
the quartiles company-wide, and counts the people who leave before the next 1
January. A person leaves when none of their spells is open, on the end date of
their last spell.

Plan. Each history row is expanded to the measurement dates it covers (about
one per row, since pay rows are yearly), and each side is then reduced to one
row per person and date by a hash aggregation over a packed key. That keeps
the latest-starting row, with ties going to the higher salary or the lower
department code. The two reduced sides join on (person, year) without another
exchange. A person's status comes from a third aggregation over their spells.
Banding uses the same exact quartile operator as the other reports, so no task
holds a whole department-year at scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.functions import band_label, is_open, pct_half_up
from leavewise.plans.banding import salary_band_counts
from leavewise.plans.snapshot import _DEPT_BITS, _SALARY_BITS, _date_code, ranked_departments

COMMON_DATE_COLUMNS = [
    "measure_date",
    "salary_bucket",
    "salary_category",
    "departed_employees_count",
    "total_employees",
    "departed_rate",
]


def measure_cap(dept_emp: DataFrame) -> Column:
    """A year before the last spell that began or ended, as a scalar subquery: no date after it is measured.

    Whoever is counted on a date was then observed for the whole year that follows it.
    Scheduled raises lie in the future and don't count as observed.
    """
    event = F.greatest("from_date", F.when(~is_open("to_date"), F.col("to_date")))
    return dept_emp.select(F.add_months(F.max(event), -12)).scalar()


def covered_years(rows: DataFrame, cap: Column) -> DataFrame:
    """Each row once per year whose 1 January falls in ``[from_date, to_date)`` and not after ``cap``.

    Rows with a NULL start or end cover no date. An open end reaches ``cap``.
    """
    start = F.col("from_date")
    first = F.year(start) + F.when((F.month(start) == 1) & (F.dayofmonth(start) == 1), 0).otherwise(1)
    # ``least`` skips NULLs, so a missing end is excluded explicitly and a missing cap
    # (no pay rows) becomes a date before every row.
    bounded_cap = F.coalesce(cap, F.lit("0001-01-01").cast("date"))
    last = F.year(F.least(F.date_sub(F.col("to_date"), 1), bounded_cap))
    bounded = rows.withColumn("_first", first).withColumn("_last", F.when(F.col("to_date").isNotNull(), last))
    years = F.when(F.col("_first") <= F.col("_last"), F.sequence(F.col("_first"), F.col("_last")))
    return bounded.withColumn("measure_year", F.explode(years)).drop("_first", "_last")


def pay_on_dates(salaries: DataFrame, cap: Column) -> DataFrame:
    """One row per person and measured year: the salary of the latest-starting pay row covering it."""
    rows = covered_years(salaries.select("emp_no", "salary", "from_date", "to_date"), cap)
    salary_code = F.coalesce(F.col("salary").cast("long") + ((1 << 31) + 1), F.lit(0).cast("long"))
    packed = F.shiftleft(_date_code("from_date"), _SALARY_BITS) + salary_code
    reduced = rows.groupBy("emp_no", "measure_year").agg(F.max(packed).alias("_pay"))
    code = F.col("_pay").bitwiseAND(F.lit((1 << _SALARY_BITS) - 1))
    return reduced.select(
        "emp_no", "measure_year", F.when(code > 0, code - ((1 << 31) + 1)).cast("int").alias("salary")
    )


def department_on_dates(dept_emp: DataFrame, departments: DataFrame, cap: Column) -> DataFrame:
    """One row per person and measured year: the department of the latest-starting known spell covering it."""
    ranked = ranked_departments(departments)
    spells = dept_emp.select("emp_no", "dept_no", "from_date", "to_date").join(
        ranked.select("dept_no", "dept_rank"), "dept_no", "inner"
    )
    rows = covered_years(spells, cap)
    packed = F.shiftleft(_date_code("from_date"), _DEPT_BITS) + ((1 << _DEPT_BITS) - 1 - F.col("dept_rank"))
    reduced = rows.groupBy("emp_no", "measure_year").agg(F.max(packed).alias("_spell"))
    rank = (1 << _DEPT_BITS) - 1 - F.col("_spell").bitwiseAND(F.lit((1 << _DEPT_BITS) - 1))
    return reduced.withColumn("dept_rank", rank).join(
        ranked.select("dept_rank", "dept_name"), "dept_rank", "inner"
    ).select("emp_no", "measure_year", "dept_name")


def leaving_status(dept_emp: DataFrame) -> DataFrame:
    """Per person: their open spells and the end of their last spell (their exit when none is open)."""
    return dept_emp.groupBy("emp_no").agg(
        F.count_if(is_open("to_date")).alias("open_spells"), F.max("to_date").alias("last_end")
    )


def staff_on_dates(dept_emp: DataFrame, salaries: DataFrame, departments: DataFrame) -> DataFrame:
    """People on each measurement date with department, pay, and 1 if they leave within the year."""
    cap = measure_cap(dept_emp)
    on_date = pay_on_dates(salaries, cap).join(
        department_on_dates(dept_emp, departments, cap), ["emp_no", "measure_year"], "inner"
    )
    next_year = F.make_date(F.col("measure_year") + 1, F.lit(1), F.lit(1))
    leaves = (F.col("open_spells") == 0) & (F.col("last_end") < next_year)
    return on_date.join(leaving_status(dept_emp), "emp_no", "inner").select(
        "emp_no",
        "measure_year",
        "dept_name",
        "salary",
        F.when(leaves, 1).otherwise(0).alias("departed_employees"),
    )


def rate_by_band_at_common_date(dept_emp: DataFrame, salaries: DataFrame, departments: DataFrame) -> DataFrame:
    """Per measurement date and quartile (cut within each department): people and leavers within a year."""
    staff = staff_on_dates(dept_emp, salaries, departments)
    banded = salary_band_counts(staff, ["measure_year", "dept_name"], ["departed_employees"])
    cells = banded.groupBy("measure_year", "salary_bucket").agg(
        F.coalesce(F.sum(F.when(F.col("departed_employees") == 1, F.col("people"))), F.lit(0)).alias("departed_employees_count"),
        F.sum("people").alias("total_employees"),
    )
    return cells.select(
        F.make_date(F.col("measure_year"), F.lit(1), F.lit(1)).alias("measure_date"),
        "salary_bucket",
        band_label("salary_bucket").alias("salary_category"),
        "departed_employees_count",
        "total_employees",
        pct_half_up("departed_employees_count", "total_employees").alias("departed_rate"),
    )


__all__ = [
    "COMMON_DATE_COLUMNS",
    "covered_years",
    "department_on_dates",
    "leaving_status",
    "pay_on_dates",
    "rate_by_band_at_common_date",
    "staff_on_dates",
]
