"""Rounding, tenure and labels on boundary values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leavewise.functions import band_label, completed_years, exact_difference, mean_half_up, pct_half_up


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0].v


@pytest.mark.parametrize(
    "part,whole,want", [(1, 32, 3.13), (23, 4000, 0.58), (0, 5, 0.0), (5, 5, 100.0), (111, 568, 19.54), (1, 3, 33.33)]
)
def test_rate_rounds_half_up_exactly(spark, part, whole, want):
    assert _one(spark, pct_half_up(F.lit(part), F.lit(whole))) == want


def test_rate_with_zero_whole_is_null(spark):
    assert _one(spark, pct_half_up(F.lit(0), F.lit(0))) is None


def test_rate_on_large_counts_is_exact(spark):
    # 1 / 20001 of a percent sits just below half a hundredth
    assert _one(spark, pct_half_up(F.lit(1), F.lit(20001))) == 0.0
    assert _one(spark, pct_half_up(F.lit(10**12 // 2 + 1), F.lit(10**12))) == 50.0


@pytest.mark.parametrize("total,count,want", [(100, 20001, 0.0), (9, 2, 4.5), (-9, 4, -2.25), (-1, 8, -0.13), (7, 3, 2.33)])
def test_mean_rounds_once(spark, total, count, want):
    assert _one(spark, mean_half_up(F.lit(total), F.lit(count))) == want


def test_mean_of_nothing_is_null(spark):
    assert _one(spark, mean_half_up(F.lit(None).cast("long"), F.lit(0))) is None


@pytest.mark.parametrize(
    "start,end,want",
    [
        ("1990-06-15", "1995-06-14", 4),
        ("1990-06-15", "1995-06-15", 5),
        ("1992-02-29", "1993-02-28", 0),
        ("1992-02-29", "1996-02-29", 4),
        ("1992-08-01", "9999-01-01", 8006),
        ("1995-06-15", "1990-06-14", -5),
        ("1995-06-15", "1990-06-16", -4),
        ("1995-06-15", "1995-03-01", 0),
    ],
)
def test_completed_years(spark, start, end, want):
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    assert _one(spark, completed_years(F.lit(s), F.lit(e))) == want


def test_completed_years_null_hire(spark):
    assert _one(spark, completed_years(F.lit(None).cast("date"), F.lit(dt.date(2000, 1, 1)))) is None


def test_labels_and_exact_difference(spark):
    assert _one(spark, band_label(F.lit(1))) == "Q1 - bottom 25% (lowest paid)"
    assert _one(spark, band_label(F.lit(7))) == "Q4 - top 25% (highest paid)"
    assert _one(spark, exact_difference(F.lit(41.55), F.lit(10.56))) == 30.99
