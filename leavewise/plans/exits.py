"""Exit forms set against the histories: why people leave, and whether the dates agree.

The forms hold one row per person. The study infers exits from the histories, so the
forms add the reason and a second opinion on the date; they never decide who has left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.functions import is_open, pct_half_up
from leavewise.plans.banding import salary_band_counts

#: Reason of leavers without a form or with an empty reason.
UNRECORDED = "unrecorded"


def clean_reason(reason: str = "reason") -> Column:
    """The reason in lower case without outer white space; null or blank gives ``unrecorded``."""
    trimmed = F.lower(F.regexp_replace(F.col(reason), r"^\s+|\s+$", ""))
    return F.when(F.length(trimmed) > 0, trimmed).otherwise(F.lit(UNRECORDED))


def exit_reasons_by_band(snapshot: DataFrame, exits: DataFrame) -> DataFrame:
    """Leavers per pay quartile (cut within departments, then pooled) and recorded reason.

    ``share_pct`` is the reason's share of the quartile's leavers, ``departed_rate`` its
    leavers per 100 people of the quartile.
    """
    reasons = snapshot.join(exits.select("emp_no", "reason"), "emp_no", "left").withColumn(
        "reason", F.when(F.col("departed_employees") == 1, clean_reason())
    )
    counted = salary_band_counts(reasons, ["dept_name"], ["reason"])
    cells = counted.groupBy("salary_bucket", "reason").agg(F.sum("people").alias("_people"))
    left = F.col("reason").isNotNull()
    bands = cells.groupBy("salary_bucket").agg(
        F.sum(F.when(left, F.col("_people"))).alias("_leavers"), F.sum("_people").alias("_all")
    )
    return cells.where(left).join(bands, "salary_bucket").select(
        "salary_bucket",
        "reason",
        F.col("_people").alias("departed_employees_count"),
        pct_half_up("_people", "_leavers").alias("share_pct"),
        pct_half_up("_people", "_all").alias("departed_rate"),
    )


def exit_date_reconciliation(dept_emp: DataFrame, leaver_rows: DataFrame, exits: DataFrame) -> DataFrame:
    """People whose exit form and histories disagree, each with the first finding that applies.

    Findings, in order: ``no_history``, ``recorded_but_current``, ``left_but_unrecorded``,
    ``date_missing``, ``pay_never_closed`` and ``dates_differ``. People without a finding
    have no row.
    """
    people = dept_emp.groupBy("emp_no").agg((F.count_if(is_open("to_date")) > 0).alias("_current"))
    forms = exits.select("emp_no", F.col("exit_date").alias("recorded_exit"), F.lit(True).alias("_form"))
    both = people.join(forms, "emp_no", "full_outer").join(
        leaver_rows.select("emp_no", F.col("to_date").alias("inferred_exit")), "emp_no", "left"
    )
    has_form, current = F.col("_form").isNotNull(), F.col("_current")
    finding = (
        F.when(current.isNull(), "no_history")
        .when(current & has_form, "recorded_but_current")
        .when(~current & ~has_form, "left_but_unrecorded")
        .when(~current & (F.col("recorded_exit").isNull() | F.col("inferred_exit").isNull()), "date_missing")
        .when(~current & is_open("inferred_exit"), "pay_never_closed")
        .when(~current & (F.col("recorded_exit") != F.col("inferred_exit")), "dates_differ")
    )
    apart = F.when(F.col("finding") == "dates_differ", F.date_diff("inferred_exit", "recorded_exit"))
    return both.withColumn("finding", finding).where(F.col("finding").isNotNull()).select(
        "emp_no", "finding", "recorded_exit", "inferred_exit", apart.alias("days_apart")
    )
