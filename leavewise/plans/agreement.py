"""Do the rate and tenure reports band the same people alike?

The rate report cuts quartiles over the whole snapshot; the tenure report cuts
them again over the rows whose person is listed in ``employees``. The two cuts
agree only when nobody is missing. This report lists the snapshot rows whose
quartile differs, and those the tenure report cannot band at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.plans.banding import N_BANDS, salary_bands
from leavewise.plans.snapshot import with_hire_date

_KEY = ["emp_no", "dept_name", "salary", "departed_employees"]


def band_membership_agreement(snapshot: DataFrame, employees: DataFrame) -> DataFrame:
    """Snapshot rows banded differently by the two reports.

    Columns: the row's ``emp_no``, ``dept_name``, ``salary`` and ``departed_employees``,
    ``rate_bands`` and ``tenure_bands`` (how many of the row's copies lie in each of the four
    bands of either cut; all 0 when the tenure report leaves the person out) and ``reason``
    (``moved`` or ``not_in_employees``). Rows are compared as multisets per key, so
    exact copies never pair up wrongly.
    """
    rate_side = salary_bands(snapshot, ["dept_name"]).select(*_KEY, "salary_bucket", F.lit("rate").alias("_side"))
    tenure_side = salary_bands(with_hire_date(snapshot, employees), ["dept_name"]).select(
        *_KEY, "salary_bucket", F.lit("tenure").alias("_side")
    )
    both = rate_side.unionByName(tenure_side)

    def copies(side: str) -> Column:
        return F.array(*[F.count_if((F.col("_side") == side) & (F.col("salary_bucket") == k)) for k in range(1, N_BANDS + 1)])

    per_key = both.groupBy(*_KEY).agg(copies("rate").alias("rate_bands"), copies("tenure").alias("tenure_bands"))
    differing = per_key.where(F.col("rate_bands") != F.col("tenure_bands"))
    left_out = F.forall("tenure_bands", lambda n: n == 0)
    return differing.withColumn("reason", F.when(left_out, F.lit("not_in_employees")).otherwise(F.lit("moved")))
