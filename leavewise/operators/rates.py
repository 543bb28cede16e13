"""Grouped departure counts and rates, and band-against-band comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leavewise.functions import exact_difference, pct_half_up


def people_in(df: DataFrame) -> Column:
    """How many people a row of ``df`` stands for."""
    return F.col("people") if "people" in df.columns else F.lit(1).cast("long")


def departure_counts(
    df: DataFrame,
    keys: Sequence[str],
    flag: str = "departed_employees",
    departed: str = "departed_employees",
    current: str = "current_employees",
    total: str = "total_employees",
) -> DataFrame:
    """Per group of ``keys``: rows flagged 1, rows flagged 0 and all rows.

    A row stands for as many people as its column ``people`` says, or for one. A single
    aggregation combines map-side, so a large group is reduced before the shuffle.
    """
    people = people_in(df)
    agg = [F.coalesce(F.sum(F.when(F.col(flag) == 1, people)), F.lit(0)).alias(departed)]
    if current:
        agg.append(F.coalesce(F.sum(F.when(F.col(flag) == 0, people)), F.lit(0)).alias(current))
    agg.append(F.coalesce(F.sum(people), F.lit(0)).alias(total))
    grouped = df.groupBy(*keys) if keys else df
    return grouped.agg(*agg)


def with_rate(df: DataFrame, part: str, whole: str, out: str) -> DataFrame:
    """Append ``out = 100 * part / whole`` rounded half up to 2 places."""
    return df.withColumn(out, pct_half_up(part, whole))


def band_gap(
    cells: DataFrame,
    keys: Sequence[str],
    rate: str,
    band: str = "salary_bucket",
    bottom: int = 1,
    top: int = 4,
) -> DataFrame:
    """Per group of ``keys``: the bottom band's rate against the top band's.

    ``gap`` is computed on the 2-place rates exactly and is NULL when either band
    is missing; ``bottom_is_higher`` is ``gap > 0``.
    """
    out = cells.groupBy(*keys).agg(
        F.max(F.when(F.col(band) == bottom, F.col(rate))).alias("bottom_rate"),
        F.max(F.when(F.col(band) == top, F.col(rate))).alias("top_rate"),
    )
    out = out.withColumn("gap", exact_difference("bottom_rate", "top_rate"))
    return out.withColumn("bottom_is_higher", F.col("gap") > 0)
