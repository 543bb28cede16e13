"""Approximate quartiles for very large workforces.

Exact banding needs a running count over every salary in a group. When an answer
within a small rank error is enough, a quantile sketch (``percentile_approx``,
merged map-side) gives the cut points in one aggregation pass, and banding is
then a comparison per row with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.functions import pct_half_up

#: Sketch accuracy; the rank error is about 1/ACCURACY of the group size.
ACCURACY = 10_000


def approx_department_band_edges(snapshot: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per department: non-null salaries and approximate 25th, 50th and 75th percentiles."""
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    out = snapshot.groupBy("dept_name").agg(F.count("salary").alias("people"), q.alias("_q"))
    return out.select(
        "dept_name",
        "people",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def approx_company_rate_by_band(snapshot: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Company-wide rate per quartile from three approximate company-wide cut points.

    NULL salaries sort first, so they fall in band 1 and count for the cut points. Equal
    salaries always share a band. The cut points come from a one-row sketch aggregate
    used as a scalar subquery; banding is a per-row comparison, and the counts are one
    more aggregation.
    """
    salary = F.coalesce(F.col("salary").cast("long"), F.lit(-(1 << 62)))
    cuts = snapshot.agg(F.percentile_approx(salary, [0.25, 0.5, 0.75], accuracy).alias("q")).select("q").scalar()
    band = F.lit(1) + sum((salary > cuts[k]).cast("int") for k in range(3))
    counts = (
        snapshot.withColumn("salary_bucket", band)
        .groupBy("salary_bucket")
        .agg(
            F.count(F.lit(1)).alias("total_employees"),
            F.count_if(F.col("departed_employees") == 1).alias("departed_employees_count"),
        )
    )
    return counts.withColumn("departed_rate", pct_half_up("departed_employees_count", "total_employees"))
