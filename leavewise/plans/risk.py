"""Which staff are likeliest to leave within a year, learned from earlier years.

Everyone employed on the same day of several past years is an example: did they leave
within the next year? A logistic regression learns from them and scores the people
employed on the last of these days. Time since hire and pay against others hired in the
same year carry the risk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.plans.snapshot import salary_on

SCORED_DAY = dt.date(2004, 3, 31)
#: Earlier years to learn from.
PAST_YEARS = 4
FEATURES = ["log_tenure", "tenure", "relative_pay", "unpaid"]


def yearly_observations(employees: DataFrame, dept_emp: DataFrame, salaries: DataFrame, days: list[dt.date]) -> DataFrame:
    """One row per person and day of ``days`` (but the last) on which they were employed.

    ``left`` is 1 if they weren't employed on the following day of ``days``. Only rows that
    had started by a day, and no end dates after it, have a part in its features. Each
    history is read once and reduced to one row per person before the join.
    """
    at = [(F.col("from_date") <= F.lit(d)) & (F.col("to_date") > F.lit(d)) for d in days]
    spells = dept_emp.where(F.col("to_date").isNotNull()).groupBy("emp_no").agg(
        F.min("from_date").alias("_first"), *[F.max(on).alias(f"_in_{k}") for k, on in enumerate(at)]
    )
    people = spells.join(salary_on(salaries, days[:-1]), "emp_no", "left").join(
        employees.select("emp_no", "hire_date"), "emp_no", "left"
    )
    seen = [
        F.struct(
            F.lit(day).alias("day"),
            F.col(f"_in_{k}").alias("employed"),
            (~F.col(f"_in_{k + 1}")).cast("int").alias("left"),
            F.col("salaries")[k].alias("salary"),
        )
        for k, day in enumerate(days[:-1])
    ]
    rows = people.select("emp_no", F.coalesce("hire_date", "_first").alias("_hired"), F.explode(F.array(*seen)).alias("_seen"))
    rows = rows.select("emp_no", "_hired", "_seen.*").where("employed").drop("employed")
    rows = rows.withColumn("_log_pay", F.when(F.col("salary") > 0, F.log("salary"))).withColumn("_year", F.year("_hired"))
    usual = rows.groupBy("day", "_year").agg(F.avg("_log_pay").alias("_usual"))
    tenure = F.greatest(F.date_diff("day", "_hired"), F.lit(0)) / 365.25
    return rows.join(usual, ["day", "_year"]).select(
        "emp_no",
        "day",
        "left",
        F.log(tenure + 0.25).alias("log_tenure"),
        tenure.alias("tenure"),
        F.coalesce(F.col("_log_pay") - F.col("_usual"), F.lit(0.0)).alias("relative_pay"),
        F.col("_log_pay").isNull().cast("double").alias("unpaid"),
    )


def departure_risk_next_year(
    employees: DataFrame, dept_emp: DataFrame, salaries: DataFrame, day: dt.date = SCORED_DAY, past_years: int = PAST_YEARS
) -> DataFrame:
    """Per person employed on ``day``: their risk of leaving within a year, and whether they did.

    Where the past years hold no example, everyone's risk is 0.5.
    """
    days = [day.replace(year=day.year + k) for k in range(-past_years, 2)]
    seen = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        yearly_observations(employees, dept_emp, salaries, days)
    )
    past, present = seen.where(F.col("day") < F.lit(day)), seen.where(F.col("day") == F.lit(day))
    outcome = F.col("left").alias("departed_employees")
    if past.isEmpty():
        return present.select("emp_no", F.lit(0.5).alias("risk"), outcome)
    model = LogisticRegression(labelCol="left", regParam=1e-4).fit(past)
    return model.transform(present).select("emp_no", vector_to_array("probability")[1].alias("risk"), outcome)
