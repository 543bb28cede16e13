"""Leaver tenure: completed years from hire to the end of the final pay row.

Tenure is averaged over leavers only, but quartiles for the tenure report are cut
over everyone in the department (leavers and stayers), so they describe the same
pay levels as the rate report. People missing from ``employees`` have no hire date
and are left out of every tenure report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.functions import band_label, completed_years, mean_half_up
from leavewise.plans.banding import salary_band_counts


def with_tenure(snapshot_hired: DataFrame) -> DataFrame:
    """Append ``tenure_years`` (completed years from hire_date to to_date) to every row."""
    return snapshot_hired.withColumn("tenure_years", completed_years("hire_date", "to_date"))


def leaver_tenure_years(snapshot_hired: DataFrame) -> DataFrame:
    """Completed years of service for each leaver row with a hire-date lookup."""
    return with_tenure(snapshot_hired.where(F.col("departed_employees") == 1)).select(
        "emp_no", "dept_name", "hire_date", "to_date", "tenure_years"
    )


def _leaver_mean(tenure: str = "tenure_years") -> list:
    """Sum and number of leavers' known tenures, over rows that stand for ``people`` each."""
    known = F.when((F.col("departed_employees") == 1) & F.col(tenure).isNotNull(), F.col("people"))
    return [F.sum(known * F.col(tenure)).alias("_tenure_sum"), F.coalesce(F.sum(known), F.lit(0)).alias("_tenure_n")]


def _finish_mean(df: DataFrame, out: str = "average_tenure") -> DataFrame:
    return df.withColumn(out, mean_half_up("_tenure_sum", "_tenure_n")).drop("_tenure_sum", "_tenure_n")


def leaver_tenure_by_band(snapshot_hired: DataFrame) -> DataFrame:
    """Mean leaver tenure per department and quartile, quartiles cut over everyone."""
    banded = salary_band_counts(with_tenure(snapshot_hired), ["dept_name"], ["departed_employees", "tenure_years"])
    cells = banded.groupBy("dept_name", "salary_bucket").agg(*_leaver_mean())
    return _finish_mean(cells).select("dept_name", "salary_bucket", "average_tenure")


def band_rate_and_tenure(band_counts: DataFrame, tenure_by_band: DataFrame) -> DataFrame:
    """Rate and mean leaver tenure side by side per department and labelled quartile.

    The two inputs are banded separately (the tenure side leaves out people missing
    from ``employees``), so this stays a join of two small cell tables.
    """
    joined = band_counts.join(tenure_by_band, ["dept_name", "salary_bucket"], "inner")
    return joined.select(
        "dept_name",
        band_label("salary_bucket").alias("salary_category"),
        "average_tenure",
        "departed_employees_count",
        "total_employees",
        "departed_rate",
    )


def leaver_tenure_by_department(tenure_years: DataFrame) -> DataFrame:
    """Leavers and their mean completed years per department."""
    t = F.col("tenure_years")
    cells = tenure_years.groupBy("dept_name").agg(
        F.count(F.lit(1)).alias("leavers"),
        F.sum(t).alias("_tenure_sum"),
        F.count(t).alias("_tenure_n"),
    )
    return _finish_mean(cells).select("dept_name", "leavers", "average_tenure")


def leaver_tenure_distribution(tenure_years: DataFrame) -> DataFrame:
    """How many leavers left after each number of completed years, per department."""
    return (
        tenure_years.where(F.col("tenure_years").isNotNull())
        .groupBy("dept_name", "tenure_years")
        .agg(F.count(F.lit(1)).alias("leavers"))
    )


def departures_by_exit_year(leaver_rows: DataFrame) -> DataFrame:
    """Leavers per department and calendar year of their final pay row's end."""
    return (
        leaver_rows.withColumn("exit_year", F.year("to_date"))
        .groupBy("dept_name", "exit_year")
        .agg(F.count(F.lit(1)).alias("leavers"))
    )
