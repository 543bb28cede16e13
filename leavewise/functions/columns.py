"""Column expressions shared by every report.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Rates and means are rounded with exact integer arithmetic:
dividing decimals in Spark rounds the quotient to a fixed scale first, and a
second rounding to two places can then move a value that sits just below a
half-way point.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: End date that marks a history row as still current ("open").
OPEN_DATE = _dt.date(9999, 1, 1)

#: Display labels of the four salary quartiles, band 1 being the lowest paid.
BAND_LABELS = {
    1: "Q1 - bottom 25% (lowest paid)",
    2: "Q2 - lower middle 25%",
    3: "Q3 - upper middle 25%",
    4: "Q4 - top 25% (highest paid)",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def open_date() -> Column:
    """The open marker as a DATE literal (never a timestamp)."""
    return F.lit(OPEN_DATE)


def is_open(to_date: Column | str = "to_date", open_on: _dt.date = OPEN_DATE) -> Column:
    """True when the row's end date equals the open marker, NULL for a NULL end.

    A NULL end is therefore never kept by a filter or counted by ``count_if``, and
    the plain equality reaches the Parquet scan as a pushed filter.
    """
    return _col(to_date) == F.lit(open_on)


def open_flag(to_date: Column | str = "to_date", open_on: _dt.date = OPEN_DATE) -> Column:
    """``is_open`` as a non-null boolean (False for a NULL end), for stored flags."""
    return F.coalesce(is_open(to_date, open_on), F.lit(False))


def _exact_quotient(num: Column, den: Column) -> Column:
    """floor(num / den) for num >= 0 and den > 0, exact on longs."""
    return F.round((num - num % den) / den).cast("long")


def pct_half_up(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half up to 2 places, as double; NULL when whole is 0.

    The rounding is done on whole hundredths, ``(20000*part + whole) div (2*whole)``,
    so the result is the exact decimal answer and only the final cast is binary.
    """
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    hundredths = _exact_quotient(p * 20000 + w, w * 2)
    return F.when(w > 0, hundredths.cast("double") / 100.0)


def mean_half_up(total: Column | str, count: Column | str) -> Column:
    """total / count rounded half away from zero to 2 places, as double; NULL when count is 0."""
    s = _col(total).cast("long")
    n = _col(count).cast("long")
    magnitude = _exact_quotient(F.abs(s) * 200 + n, n * 2)
    signed = F.when(s < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, signed.cast("double") / 100.0)


def exact_difference(a: Column | str, b: Column | str) -> Column:
    """a - b for two 2-place rates, computed on hundredths so no binary noise appears."""
    ha = F.round(_col(a) * 100).cast("long")
    hb = F.round(_col(b) * 100).cast("long")
    return (ha - hb).cast("double") / 100.0


def band_label(band: Column | str = "salary_bucket") -> Column:
    """Quartile label: 1, 2 and 3 map to their names, anything else to the top band."""
    b = _col(band)
    return (
        F.when(b == 1, F.lit(BAND_LABELS[1]))
        .when(b == 2, F.lit(BAND_LABELS[2]))
        .when(b == 3, F.lit(BAND_LABELS[3]))
        .otherwise(F.lit(BAND_LABELS[4]))
    )


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Whole years from ``start`` to ``end``, truncated toward zero, as bigint.

    The calendar-year difference is reduced by one when the end's month and day
    fall before the start's (so 1992-02-29 to 1993-02-28 is 0 years), and the
    result for an end before the start is the negative of the years the other
    way round. NULL if either date is NULL.
    """
    s, e = _col(start), _col(end)
    years = (F.year(e) - F.year(s)).cast("long")
    md_s = F.month(s) * 100 + F.dayofmonth(s)
    md_e = F.month(e) * 100 + F.dayofmonth(e)
    return (
        F.when((years > 0) & (md_e < md_s), years - 1)
        .when((years < 0) & (md_e > md_s), years + 1)
        .otherwise(years)
    )


def latest_first(date: Column | str) -> Column:
    """Sort key that puts later dates first and NULL dates last when sorted ascending."""
    return F.coalesce(-F.unix_date(_col(date)).cast("long"), F.lit(1 << 62))
