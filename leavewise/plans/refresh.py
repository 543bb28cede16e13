"""Bring a kept snapshot up to date from history rows delivered after the extract.

A delivery sends all rows that a person has for a start date. They stand in place of
every earlier row with the same person and start, in the history and in earlier
deliveries. Only the people named in the changes can have a different snapshot, so only
their histories are merged and rebuilt; everyone else's snapshot rows are carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.plans.snapshot import workforce_snapshot

#: What a delivered row replaces: all rows of the same person and start.
CHANGE_KEY = ["emp_no", "from_date"]


def latest_deliveries(changes: DataFrame) -> DataFrame:
    """The rows of the last delivery (``batch_no``) for each person and start."""
    last = changes.groupBy(*CHANGE_KEY).agg(F.max("batch_no").alias("batch_no"))
    return changes.join(last, [*CHANGE_KEY, "batch_no"], "left_semi")


def merge_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """History with the rows that were delivered again replaced, and new rows added."""
    kept = history.join(changes.select(*CHANGE_KEY).distinct(), CHANGE_KEY, "left_anti")
    columns = [c for c in history.columns if c in changes.columns]
    return kept.select(*columns).unionByName(latest_deliveries(changes).select(*columns))


def refresh_snapshot(
    snapshot: DataFrame,
    dept_emp: DataFrame,
    salaries: DataFrame,
    departments: DataFrame,
    dept_emp_changes: DataFrame,
    salary_changes: DataFrame,
) -> DataFrame:
    """Apply history changes and rebuild the snapshot rows of the people they touch.

    ``snapshot`` must have been built from ``dept_emp`` and ``salaries``. Histories are cut to
    the touched people before anything else, with a semi-join that Spark broadcasts when
    their list is small.
    """
    touched = dept_emp_changes.select("emp_no").unionByName(salary_changes.select("emp_no")).distinct()
    rebuilt = workforce_snapshot(
        merge_history(dept_emp.join(touched, "emp_no", "left_semi"), dept_emp_changes),
        merge_history(salaries.join(touched, "emp_no", "left_semi"), salary_changes),
        departments,
    )
    untouched = snapshot.join(touched, "emp_no", "left_anti").select(*snapshot.columns)
    return untouched.unionByName(rebuilt.select(*snapshot.columns))
