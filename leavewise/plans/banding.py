"""Salary quartiles as the study cuts them.

Rows are ordered by salary (NULL first), then ``emp_no``, then ``dept_name``, so
that ties on a band edge fall the same way on every run and in every engine.

Reports that only count people use :func:`salary_band_counts`, which counts first and
bands the counts. :func:`salary_bands` bands every row, for reports that list people.
Neither ever holds a whole group in one task, and neither depends on the input's size.

Banding reads its rows more than once. Both functions therefore write the columns that they
need to the shared folder when called, so that what leads up to these rows runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.operators import ntile_band_counts, ntile_bands
from leavewise.operators.storage import written

BAND_ORDER = ("salary", "emp_no", "dept_name")

#: Salary bands are quartiles.
N_BANDS = 4


def _id_range():
    """Ranges of 65,536 person ids, by which a large salary cell on a band edge is split."""
    return F.shiftright(F.col("emp_no"), 16)


def salary_bands(df: DataFrame, within: Sequence[str], out: str = "salary_bucket") -> DataFrame:
    """Add ``out``, the salary quartile (1 = lowest paid) of each row within ``within``.

    ``within`` may be empty for one company-wide cut.
    """
    return ntile_bands(written(df, "banding"), list(within), list(BAND_ORDER), N_BANDS, out, refine=_id_range())


def salary_band_counts(
    df: DataFrame, within: Sequence[str], keep: Sequence[str], out: str = "salary_bucket", order: Sequence[str] = BAND_ORDER
) -> DataFrame:
    """``people`` per salary, quartile within ``within`` and combination of the columns in ``keep``.

    The result may hold several rows for one combination, so add up ``people``.
    """
    rows = written(df.select(*dict.fromkeys([*within, *keep, *order])), "banding")
    return ntile_band_counts(rows, list(within), list(order), list(keep), N_BANDS, out, refine=_id_range())
