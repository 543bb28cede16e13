"""Checks on irregular input that changes or drops results.

None of these alters the input. They name the rows and people the study counts
twice, skips, or gives an odd value, so a reader can judge the figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.functions import is_open
from leavewise.plans.snapshot import assignment_summary, pay_summary


def orphan_history_people(dept_emp: DataFrame, salaries: DataFrame, employees: DataFrame) -> DataFrame:
    """People in either history but not in ``employees``, with their row counts."""
    spells = dept_emp.groupBy("emp_no").agg(F.count(F.lit(1)).alias("dept_rows"))
    pay = salaries.groupBy("emp_no").agg(F.count(F.lit(1)).alias("pay_rows"))
    people = spells.join(pay, "emp_no", "full_outer")
    return people.join(employees.select("emp_no"), "emp_no", "left_anti").select(
        "emp_no",
        F.coalesce("dept_rows", F.lit(0).cast("long")).alias("dept_rows"),
        F.coalesce("pay_rows", F.lit(0).cast("long")).alias("pay_rows"),
    )


def multi_row_snapshot_people(snapshot: DataFrame) -> DataFrame:
    """People with more than one snapshot row, with their row and department counts."""
    per_dept = snapshot.groupBy("emp_no", "dept_name").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_dept.groupBy("emp_no")
        .agg(F.sum("rows").alias("snapshot_rows"), F.count(F.lit(1)).alias("departments"))
        .where(F.col("snapshot_rows") > 1)
    )


def open_pay_leavers(leaver_rows: DataFrame) -> DataFrame:
    """Leavers whose final pay row was never closed."""
    return leaver_rows.where(is_open("to_date")).select("emp_no", "dept_name", "salary")


def unpaid_leavers(dept_emp: DataFrame, salaries: DataFrame) -> DataFrame:
    """People with spells, none open, and no pay row at all."""
    spells = dept_emp.groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("spells"), F.count_if(is_open("to_date")).alias("_open")
    )
    left = spells.where(F.col("_open") == 0).select("emp_no", "spells")
    paid = salaries.select("emp_no").distinct()
    return left.join(paid, "emp_no", "left_anti")


def unpaid_current_staff(dept_emp: DataFrame, salaries: DataFrame, departments: DataFrame) -> DataFrame:
    """People with an open known spell and no open pay row, who are absent from the snapshot."""
    spells = assignment_summary(dept_emp, departments).where(F.col("open_known_spells") > 0).select("emp_no")
    pay = pay_summary(salaries)
    joined = spells.join(pay, "emp_no", "left")
    return joined.where(F.coalesce(F.col("open_pay_rows"), F.lit(0)) == 0).select(
        "emp_no",
        F.coalesce(F.col("pay_rows"), F.lit(0).cast("long")).alias("pay_rows"),
        F.col("last_pay_end"),
    )


def _row_checks(df: DataFrame, counted: dict[str, Column], repeated: str) -> tuple[DataFrame, list[Column]]:
    """A history counted per distinct row, and the aggregations that read its checks from it.

    The count per distinct row combines map-side. ``repeated`` (rows minus distinct
    rows) and each condition in ``counted`` (tested on a distinct row and weighted by
    its count) then come from the same scan and shuffle, instead of one pass each.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    zero = F.lit(0).cast("long")
    aggs = [F.coalesce(F.sum(F.col("_n") - 1), zero).alias(repeated)]
    aggs += [F.coalesce(F.sum(F.when(cond, F.col("_n"))), zero).alias(name) for name, cond in counted.items()]
    return grouped, aggs


def input_quality_report(
    employees: DataFrame,
    departments: DataFrame,
    dept_emp: DataFrame,
    salaries: DataFrame,
) -> DataFrame:
    """Eleven named counts of irregular rows and people; zero counts are reported.

    Each history is read twice: once per distinct row, once per person.
    """
    known = departments.select("dept_no", F.lit(True).alias("_known"))
    spell_rows, spell_aggs = _row_checks(
        dept_emp,
        {
            "unknown_department_rows": F.col("_known").isNull(),
            "null_assignment_end_rows": F.col("to_date").isNull(),
        },
        "repeated_assignment_rows",
    )
    spell_checks = spell_rows.join(known, "dept_no", "left").agg(*spell_aggs)
    pay_rows, pay_aggs = _row_checks(
        salaries,
        {"null_pay_end_rows": F.col("to_date").isNull(), "null_salary_rows": F.col("salary").isNull()},
        "repeated_pay_rows",
    )
    pay_checks = pay_rows.agg(*pay_aggs)

    people = assignment_summary(dept_emp, departments).join(pay_summary(salaries), "emp_no", "full_outer")
    people = people.join(employees.select("emp_no", F.lit(True).alias("_listed")), "emp_no", "left")
    person_checks = people.agg(
        F.count_if(F.col("_listed").isNull()).alias("history_people_not_in_employees"),
        F.count_if(
            (F.col("open_known_spells") > 0) & (F.coalesce(F.col("open_pay_rows"), F.lit(0)) == 0)
        ).alias("current_without_open_pay"),
        F.count_if((F.col("spell_rows") > 0) & (F.col("open_spells") == 0) & F.col("pay_rows").isNull()).alias(
            "leavers_without_pay"
        ),
        F.count_if(
            (F.col("open_spells") == 0) & F.col("latest_known").isNotNull() & is_open("latest_pay.to_date")
        ).alias("leavers_with_open_pay"),
        # The snapshot pairs each open known spell with each open pay row.
        F.count_if(F.col("open_known_spells") * F.col("open_pay_rows") > 1).alias("people_with_several_snapshot_rows"),
    )

    def as_rows(checks: DataFrame) -> DataFrame:
        named = [F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("row_count")) for c in checks.columns]
        return checks.select(F.inline(F.array(*named)))

    return as_rows(spell_checks).unionByName(as_rows(pay_checks)).unionByName(as_rows(person_checks))
