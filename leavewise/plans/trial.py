"""Groups for a controlled pay trial among low-paid staff.

The reports show that low-paid people leave more, but not that a raise would keep them. A
trial can: alike people are paired, and chance decides who of each pair gets a raise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.operators.numbering import numbered
from leavewise.plans.departments import department_bands
from leavewise.plans.snapshot import SNAPSHOT_COLUMNS

#: Ids in the extracts that stand for no person.
PLACEHOLDERS = (500,)


def pay_trial_groups(snapshot: DataFrame, employees: DataFrame, placeholders: Sequence[int] = PLACEHOLDERS) -> DataFrame:
    """Pairs of current staff in the lowest pay quartile of their department, by department and hire year.

    Neighbours by salary form a pair; a last one without a partner is left out, and so are people
    whose snapshot rows differ. ``trial_group`` is ``raise`` for one of a pair and ``control`` for the
    other, drawn by a digest of the pair's name: the same tables always give the same draw.
    """
    # Alike rows of one person may lie in two bands, so the lowest counts. Nobody with differing rows has "low <=> high".
    row = F.struct(*[c for c in SNAPSHOT_COLUMNS if c != "emp_no"])
    staff = department_bands(snapshot).where(~F.col("emp_no").isin(*placeholders)).groupBy("emp_no")
    staff = staff.agg(F.min(row).alias("low"), F.max(row).alias("high"), F.min("salary_bucket").alias("salary_bucket"))
    low_paid = staff.where("low <=> high and salary_bucket = 1 and low.departed_employees = 0 and low.salary is not null")
    hired = employees.where("hire_date is not null").select("emp_no", F.year("hire_date").alias("hire_year"))
    people = low_paid.select("emp_no", "low.dept_name", "low.salary").join(hired, "emp_no")

    placed = numbered(people, ["dept_name", "hire_year"], ["salary", "emp_no"], "place", size="people")
    placed = placed.withColumn("pair_no", F.expr("(place + 1) div 2"))
    pair = ["dept_name", "hire_year", "pair_no"]
    paired = placed.where("place % 2 = 0 or place < people")
    first_gets_it = F.md5(F.concat_ws("|", *pair).cast("binary")) < "8"
    drawn = F.when((F.col("place") % 2 == 1) == first_gets_it, "raise").otherwise("control")
    return paired.select("emp_no", "dept_name", "hire_year", "pair_no", "salary", drawn.alias("trial_group"))
