"""Monthly staff statement per department.

A spell covers a run of month openings. Overlapping and adjoining runs of a person are
merged, once per department and once over all departments. A merged run then adds one
person when it starts and takes one away when it ends, so the statement is a running sum
over a few hundred months and never lists a person once per month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions import pct_half_up
from leavewise.plans.snapshot import named_assignments

FIRST_MONTH = dt.date(1986, 1, 1)
LAST_MONTH = dt.date(2005, 3, 1)


def _months_between(first: dt.date, last: dt.date) -> int:
    return 12 * (last.year - first.year) + last.month - first.month


def _opening_from(day: str, first: dt.date) -> Column:
    """Number of the first month opening on or after ``day``; ``first`` has number 0."""
    late = (F.dayofmonth(day) > 1).cast("int")
    return F.year(day) * 12 + F.month(day) - (12 * first.year + first.month) + late


def merged_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs ``[start, end)`` that overlap or adjoin within ``keys``."""
    distinct = runs.select(*keys, "start", "end").distinct()
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= reached, 0).otherwise(1)
    numbered = distinct.withColumn("_opens", opens).withColumn("_run", F.sum("_opens").over(order))
    return numbered.groupBy(*keys, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run")


def workforce_movement_by_month(
    dept_emp: DataFrame, departments: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH
) -> DataFrame:
    """Opening and closing staff, hires, transfers, leavers and turnover per month and department.

    A person counts once per department name. Someone who appears in a department was
    ``hired`` if they were in none on the opening day, else ``transferred_in``; leaving is
    split in the same way. Spells without an end date don't count.
    """
    months = _months_between(first, last) + 1
    spells = named_assignments(dept_emp, departments).where(F.col("to_date").isNotNull())
    runs = spells.select(
        "emp_no",
        "dept_name",
        F.greatest(_opening_from("from_date", first), F.lit(0)).alias("start"),
        F.least(_opening_from("to_date", first), F.lit(months + 1)).alias("end"),
    ).where("start < end")
    inside = merged_runs(runs, ["emp_no", "dept_name"])
    employed = merged_runs(runs, ["emp_no"])

    def changes(edge: str) -> DataFrame:
        """Runs that start or end per department and month opening, split by what the person did before or after."""
        own = inside.select("emp_no", "dept_name", F.col(edge).alias("at"))
        whole = employed.select("emp_no", F.col(edge).alias("at"), F.lit(True).alias("_edge"))
        joined = own.join(whole, ["emp_no", "at"], "left")
        return joined.groupBy("dept_name", "at").agg(
            F.count("_edge").alias(f"{edge}_all"), F.count_if(F.col("_edge").isNull()).alias(f"{edge}_moved")
        )

    names = inside.select("dept_name").distinct()
    every = names.select("dept_name", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("at"))
    columns = ["start_all", "start_moved", "end_all", "end_moved"]
    moves = every.join(changes("start"), ["dept_name", "at"], "left").join(changes("end"), ["dept_name", "at"], "left")
    moves = moves.fillna(0, columns)
    came, went = F.col("start_all") + F.col("start_moved"), F.col("end_all") + F.col("end_moved")
    moves = moves.withColumn("closing_staff", F.sum(came - went).over(Window.partitionBy("dept_name").orderBy("at")))
    moves = moves.withColumn("opening_staff", F.col("closing_staff") - came + went)
    return moves.where("at > 0 and (opening_staff > 0 or closing_staff > 0)").select(
        F.add_months(F.lit(first), F.col("at") - 1).alias("month"),
        "dept_name",
        "opening_staff",
        F.col("start_all").alias("hired"),
        F.col("start_moved").alias("transferred_in"),
        F.col("end_all").alias("departed"),
        F.col("end_moved").alias("transferred_out"),
        "closing_staff",
        pct_half_up(F.col("end_all") * 2, F.col("opening_staff") + F.col("closing_staff")).alias("turnover_rate"),
    )
