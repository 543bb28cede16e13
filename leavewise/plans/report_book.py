"""The study's reports in reading order, worst cells first, and all of them as one numbered book."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.operators.storage import written

#: Reports of the book in their order, each with the column it is sorted by from high to low, if any.
SORTED_BY = {
    "rate_by_department_band": "departed_rate",
    "leaver_tenure_by_band": None,
    "rate_by_cohort_band": "pct_of_departed_employees",
    "rate_by_cohort_department_band": "pct_of_departed_employees",
}


def _band(df: DataFrame) -> Column:
    """The band's number, from its label ("Q1 - ...") where the report has only that."""
    return F.col("salary_bucket") if "salary_bucket" in df.columns else F.substring("salary_category", 2, 1).cast("int")


def reading_order(df: DataFrame, report: str) -> list[Column]:
    """Highest rate first, then hire year, department and band; tenure goes by band, then department."""
    rate = SORTED_BY[report]
    if rate is None:
        return [_band(df).asc(), F.col("dept_name").asc()]
    keys = [F.col(c).asc_nulls_first() for c in ("hire_year", "dept_name") if c in df.columns]
    return [F.col(rate).desc(), *keys, _band(df).asc()]


def in_reading_order(df: DataFrame, report: str) -> DataFrame:
    """A report with its own columns, sorted for a reader."""
    return df.orderBy(*reading_order(df, report))


def publish(df: DataFrame, report: str) -> DataFrame:
    """Write a report down and show it as the view ``sorted_<report>``.

    Files are not read in the order they were written, so the view sorts the report's few rows itself.
    """
    kept = in_reading_order(written(df, f"sorted_{report}"), report)
    kept.createOrReplaceTempView(f"sorted_{report}")
    return kept


def report_book(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports as numbered lines with common columns. Each is a small table of cells."""

    def lines(name: str, df: DataFrame) -> DataFrame:
        def own(column: str, kind: str) -> Column:
            return (F.col(column) if column in df.columns else F.lit(None)).cast(kind).alias(column)

        return df.select(
            F.lit(name).alias("report"),
            F.row_number().over(Window.orderBy(*reading_order(df, name))).cast("long").alias("line_no"),
            own("hire_year", "int"),
            own("dept_name", "string"),
            _band(df).alias("salary_bucket"),
            own("departed_employees_count", "long"),
            F.col(SORTED_BY[name] or "average_tenure").alias("value"),
        )

    return reduce(DataFrame.unionByName, [lines(name, df) for name, df in reports.items()])
