"""Who stays, by starting pay.

The snapshot reads a leaver's pay at exit and a stayer's pay today. Starting pay is read
at the same moment for everyone, so it can't be an effect of having stayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions import completed_years, is_open
from leavewise.plans.banding import salary_band_counts
from leavewise.plans.snapshot import first_salary

#: Last day that the histories cover in full.
OBSERVED_UNTIL = dt.date(2005, 3, 31)


def service_histories(
    employees: DataFrame, dept_emp: DataFrame, salaries: DataFrame, exits: DataFrame, until: dt.date = OBSERVED_UNTIL
) -> DataFrame:
    """Per person: hire year, starting pay and ``last_year``, the last year of service they are watched in.

    ``left_in_it`` tells whether they left during that year. A leaver's exit is the form's
    date or else the end of their last spell; leavers with neither have no row.
    """
    spells = dept_emp.groupBy("emp_no").agg(
        (F.count_if(is_open("to_date")) == 0).alias("_left"), F.max("to_date").alias("_last_end")
    )
    people = (
        employees.where(F.col("hire_date").isNotNull())
        .select("emp_no", "hire_date")
        .join(spells, "emp_no")
        .join(first_salary(salaries), "emp_no")
        .join(exits.select("emp_no", "exit_date"), "emp_no", "left")
    )
    people = people.withColumn("_exit", F.coalesce("exit_date", "_last_end")).where("not _left or _exit is not null")
    watched = completed_years("hire_date", F.lit(until)) - 1
    served = F.when(F.col("_left"), completed_years("hire_date", "_exit"))
    return people.select(
        "emp_no",
        F.year("hire_date").alias("hire_year"),
        "salary",
        F.least(watched, served).alias("last_year"),
        F.coalesce(served <= watched, F.lit(False)).alias("left_in_it"),
    )


def retention_by_starting_pay(histories: DataFrame) -> DataFrame:
    """Share of people still employed after each year of service, per quartile of starting pay.

    Quartiles are cut within each hire year. ``retained_pct`` multiplies the shares that
    stayed in each year so far, so people hired recently count for the years they were watched.
    """
    counted = salary_band_counts(histories, ["hire_year"], ["last_year", "left_in_it"], order=["salary", "emp_no"])
    counted = counted.where("last_year >= 0")
    ends = counted.groupBy("salary_bucket", "last_year").agg(
        F.sum("people").alias("_ending"), F.coalesce(F.sum(F.when(F.col("left_in_it"), F.col("people"))), F.lit(0)).alias("_left")
    )
    years = ends.groupBy("salary_bucket").agg(F.max("last_year").alias("_most"))
    years = years.select("salary_bucket", F.explode(F.sequence(F.lit(0).cast("long"), "_most")).alias("last_year"))
    years = years.join(ends, ["salary_bucket", "last_year"], "left").fillna(0, ["_ending", "_left"])
    onward = Window.partitionBy("salary_bucket").orderBy(F.col("last_year").desc())
    years = years.withColumn("at_risk", F.sum("_ending").over(onward))
    so_far = F.collect_list(1 - F.col("_left") / F.col("at_risk")).over(Window.partitionBy("salary_bucket").orderBy("last_year"))
    return years.select(
        "salary_bucket",
        F.col("last_year").cast("int").alias("service_year"),
        "at_risk",
        F.col("_left").alias("departed_employees_count"),
        (F.aggregate(so_far, F.lit(1.0), lambda product, stayed: product * stayed) * 100).alias("retained_pct"),
    )
