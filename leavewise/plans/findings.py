"""Headline findings: pooled band rates, steps, spreads, gaps and rankings.

These work on the small per-cell tables of the reports, never on person rows, so
their windows and rankings run over a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions import band_label, exact_difference, pct_half_up
from leavewise.operators import band_gap
from leavewise.plans.banding import salary_band_counts
from leavewise.plans.departments import band_cell_counts


def _labelled_band_rates(cells: DataFrame) -> DataFrame:
    return cells.select(
        "salary_bucket",
        band_label("salary_bucket").alias("salary_category"),
        "departed_employees_count",
        "total_employees",
        "departed_rate",
    )


def company_rate_by_band(band_counts: DataFrame) -> DataFrame:
    """Company-wide rate per quartile, pooling the quartiles cut within each department.

    Counts are summed over departments and the rate is recomputed from the sums,
    never averaged.
    """
    pooled = band_counts.groupBy("salary_bucket").agg(
        F.sum("departed_employees_count").alias("departed_employees_count"),
        F.sum("total_employees").alias("total_employees"),
    )
    pooled = pooled.withColumn("departed_rate", pct_half_up("departed_employees_count", "total_employees"))
    return _labelled_band_rates(pooled)


def company_rate_by_band_single_cut(snapshot: DataFrame) -> DataFrame:
    """Company-wide rate per quartile, with one set of quartiles cut over all staff."""
    cells = band_cell_counts(salary_band_counts(snapshot, [], ["departed_employees"]), ["salary_bucket"])
    return _labelled_band_rates(cells)


def band_rate_steps(band_rates: DataFrame) -> DataFrame:
    """Points the rate falls from each quartile to the next higher one (NULL for band 1)."""
    previous = F.lag("departed_rate").over(Window.orderBy("salary_bucket"))
    stepped = band_rates.withColumn(
        "drop_from_previous",
        F.when(
            F.lag("salary_bucket").over(Window.orderBy("salary_bucket")) == F.col("salary_bucket") - 1,
            exact_difference(previous, F.col("departed_rate")),
        ),
    )
    return stepped.select("salary_bucket", "departed_rate", "drop_from_previous")


def department_rate_spread(department_rates: DataFrame) -> DataFrame:
    """Lowest and highest department rate and their difference, in one row."""
    out = department_rates.agg(
        F.min("departure_rate").alias("min_rate"),
        F.max("departure_rate").alias("max_rate"),
    )
    return out.withColumn("spread", exact_difference("max_rate", "min_rate"))


def department_band_gap(band_counts: DataFrame) -> DataFrame:
    """Per department, band 1's rate against band 4's."""
    return band_gap(band_counts, ["dept_name"], rate="departed_rate").select(
        "dept_name", "bottom_rate", "top_rate", "gap", "bottom_is_higher"
    )


def cohort_band_gap(cohort_counts: DataFrame) -> DataFrame:
    """Per hire year, band 1's rate against band 4's, quartiles cut within the year."""
    return band_gap(cohort_counts, ["hire_year"], rate="pct_of_departed_employees").select(
        "hire_year", "bottom_rate", "top_rate", "gap", "bottom_is_higher"
    )


def cohort_department_band_gap(cells: DataFrame) -> DataFrame:
    """Per hire year and department, hire-year band 1's rate against band 4's."""
    return band_gap(cells, ["hire_year", "dept_name"], rate="pct_of_departed_employees").select(
        "hire_year", "dept_name", "bottom_rate", "top_rate", "gap", "bottom_is_higher"
    )


def _consistency(gaps: DataFrame, dimension: str) -> DataFrame:
    return gaps.agg(
        F.count(F.lit(1)).alias("group_count"),
        F.count("gap").alias("comparable_count"),
        F.count_if(F.col("bottom_is_higher")).alias("holding_count"),
    ).select(F.lit(dimension).alias("dimension"), "group_count", "comparable_count", "holding_count")


def band_gap_consistency(department_gaps: DataFrame, cohort_gaps: DataFrame) -> DataFrame:
    """In how many departments and hire years the lowest band leaves more than the top."""
    return _consistency(department_gaps, "department").unionByName(_consistency(cohort_gaps, "cohort"))


def severity_ranking(band_counts: DataFrame, top: int = 3) -> DataFrame:
    """Departments with the highest band-1 departure rate (ties by name)."""
    w = Window.orderBy(F.col("departed_rate").desc(), F.col("dept_name").asc())
    ranked = band_counts.where(F.col("salary_bucket") == 1).withColumn("severity_rank", F.row_number().over(w))
    return ranked.where(F.col("severity_rank") <= top).select("severity_rank", "dept_name", "departed_rate")


def volume_ranking(band_counts: DataFrame, top: int = 2) -> DataFrame:
    """Departments whose band 1 contributes most leavers, with share and running share.

    The total counts leavers in *all* bands; the running share accumulates counts
    and is rounded once.
    """
    order = [F.col("departed_employees_count").desc(), F.col("dept_name").asc()]
    w = Window.orderBy(*order)
    total = F.col("_total")
    ranked = (
        band_counts.withColumn("_total", F.sum("departed_employees_count").over(Window.partitionBy()))
        .where(F.col("salary_bucket") == 1)
        .withColumn("volume_rank", F.row_number().over(w))
        .withColumn(
            "_running", F.sum("departed_employees_count").over(w.rowsBetween(Window.unboundedPreceding, 0))
        )
    )
    return ranked.where(F.col("volume_rank") <= top).select(
        "volume_rank",
        "dept_name",
        F.col("departed_employees_count").alias("low_paid_leavers"),
        pct_half_up(F.col("departed_employees_count"), total).alias("share_pct"),
        pct_half_up(F.col("_running"), total).alias("cumulative_share_pct"),
    )


def leaver_tenure_band_gap(tenure_by_band: DataFrame) -> DataFrame:
    """Per department, band 1's mean leaver tenure against band 4's.

    Tests the second half of the study's step-4 finding: if low-paid leavers
    are also the shorter-tenured ones, ``gap`` (band 1 minus band 4, exact on the
    2-place means) is negative and ``bottom_is_shorter`` is true. NULL when either
    band has no leaver with a hire date.
    """
    out = tenure_by_band.groupBy("dept_name").agg(
        F.max(F.when(F.col("salary_bucket") == 1, F.col("average_tenure"))).alias("bottom_tenure"),
        F.max(F.when(F.col("salary_bucket") == 4, F.col("average_tenure"))).alias("top_tenure"),
    )
    out = out.withColumn("gap", exact_difference("bottom_tenure", "top_tenure"))
    return out.withColumn("bottom_is_shorter", F.col("gap") < 0)


def cohort_band_rate_pivot(cohort_counts: DataFrame) -> DataFrame:
    """One row per hire year with the departure rate of each hire-year quartile.

    The cohort test reads across each row: the claim holds in a year when
    ``rate_q1`` is the highest.
    """
    return cohort_counts.groupBy("hire_year").agg(
        F.sum("total_employees").alias("people"),
        *[
            F.max(F.when(F.col("salary_bucket") == b, F.col("pct_of_departed_employees"))).alias(f"rate_q{b}")
            for b in (1, 2, 3, 4)
        ],
    )


def pay_effect_at_equal_tenure(cells: DataFrame) -> DataFrame:
    """Do the lowest paid leave more than each higher quartile at equal tenure?

    ``cells`` has leavers and stayers per hire year, department and hire-year quartile. Each
    hire year and department is a stratum. The Mantel-Haenszel odds ratio pools them (above 1:
    the lowest paid leave more) and ``chi_square`` tests it, without continuity correction.
    Always three rows; both figures are NULL where no stratum can be compared.
    """
    left, stayed = F.col("departed_employees_count"), F.col("current_employees_count")

    def of_band(band: int, count: Column) -> Column:
        return F.sum(F.when(F.col("salary_bucket") == band, count)).cast("double")

    strata = cells.where(F.col("hire_year").isNotNull()).groupBy("hire_year", "dept_name").agg(
        of_band(1, left).alias("a"),
        of_band(1, stayed).alias("b"),
        *[of_band(k, left).alias(f"c{k}") for k in (2, 3, 4)],
        *[of_band(k, stayed).alias(f"d{k}") for k in (2, 3, 4)],
    )
    a, b = F.col("a"), F.col("b")
    sums = []
    for k in (2, 3, 4):
        c, d = F.col(f"c{k}"), F.col(f"d{k}")
        n = a + b + c + d
        variance = (a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))
        sums += [
            F.struct(
                F.lit(k).alias("compared_bucket"),
                F.count(n).alias("strata"),
                F.sum(a * d / n).alias("more"),
                F.sum(b * c / n).alias("less"),
                F.sum(F.when(n.isNotNull(), a)).alias("seen"),
                F.sum((a + b) * (a + c) / n).alias("expected"),
                F.sum(variance).alias("variance"),
            ).alias(f"to_{k}")
        ]
    rows = strata.agg(*sums).select(F.inline(F.array("to_2", "to_3", "to_4")))
    off = F.col("seen") - F.col("expected")
    return rows.select(
        "compared_bucket",
        "strata",
        F.when(F.col("less") > 0, F.col("more") / F.col("less")).alias("odds_ratio"),
        F.when(F.col("variance") > 0, off * off / F.col("variance")).alias("chi_square"),
    )
