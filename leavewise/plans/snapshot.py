"""From assignment and pay histories to one snapshot row per person (and spell).

A person is a leaver when none of their department spells is open. Their row
carries the department of their latest known spell and the pay and end date of
their latest pay row. Current staff get one row per pair of an open known spell
and an open pay row, so double open rows show up as several rows.

Scale notes. Choosing "the latest pair" over every spell x pay-period pair of a
person is the same as taking the latest spell and the latest pay row separately
(the sort keys of the two sides never interleave in a way that couples them), so
both histories are first reduced to one row per person with an aggregation
(``min``/``max`` over a struct). Aggregations combine map-side, so a person with
millions of pay rows (an agency pool id) is reduced inside each task before the
shuffle instead of being sorted in one task. Both reduced sides are hash
partitioned on ``emp_no`` and join without another exchange. ``departments`` is a
tiny dimension that Spark broadcasts by its size statistics.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leavewise.functions import OPEN_DATE, is_open, latest_first, open_date

SNAPSHOT_COLUMNS = ["emp_no", "dept_name", "salary", "to_date", "departed_employees"]


def open_assignments(dept_emp: DataFrame) -> DataFrame:
    """Spells whose end date is the open marker, any department code, repeats kept."""
    return dept_emp.where(is_open("to_date")).select("emp_no", "dept_no", "from_date", "to_date")


def named_assignments(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Spells whose code names a department (exact match), with that department's name."""
    return dept_emp.join(departments.select("dept_no", "dept_name"), "dept_no", "inner").select(
        "emp_no", "dept_no", "dept_name", "from_date", "to_date"
    )


def unknown_department_assignments(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Spells whose code names no department; every report skips them."""
    return dept_emp.join(departments.select("dept_no"), "dept_no", "left_anti").select(
        "emp_no", "dept_no", "from_date", "to_date"
    )


def leaver_assignments(dept_emp: DataFrame) -> DataFrame:
    """All spells of people with no open spell; a transfer is not a departure.

    The open people are de-duplicated first, so a person with very many open rows
    is collapsed map-side instead of being buffered whole by the join.
    """
    open_people = dept_emp.where(is_open("to_date")).select("emp_no").distinct()
    return dept_emp.join(open_people, "emp_no", "left_anti").select("emp_no", "dept_no", "from_date", "to_date")


def assignment_pay_pairs(dept_emp: DataFrame, salaries: DataFrame) -> DataFrame:
    """Every spell paired with every pay period of the same person, with no date test.

    This is the full per-person product; the snapshot never builds it.
    """
    spells = dept_emp.select("emp_no", "dept_no", F.col("to_date").alias("dept_to_date"))
    pay = salaries.select("emp_no", "salary", F.col("to_date").alias("pay_to_date"))
    return spells.join(pay, "emp_no", "inner").select("emp_no", "dept_no", "dept_to_date", "salary", "pay_to_date")


# Packed sort keys. ``max`` over a struct forces a sort-based aggregation (a struct
# is not a fixed-width buffer), so the snapshot packs each ordering into one long
# and keeps Spark's hash aggregation with map-side combining.
_DATE_BITS = 22  # day numbers of years 0001-9999, shifted to start at 1; 0 is NULL
_DATE_SHIFT = 719163  # days from 0001-01-01 to 1970-01-01, plus one
_SALARY_BITS = 33  # any INT shifted to start at 1; 0 is NULL
_DEPT_BITS = 31  # any department rank


def _date_code(c: str) -> Column:
    return F.coalesce(F.unix_date(F.col(c)).cast("long") + _DATE_SHIFT, F.lit(0).cast("long"))


def _date_decode(code: Column) -> Column:
    return F.when(code > 0, F.date_from_unix_date((code - _DATE_SHIFT).cast("int")))


def ranked_departments(departments: DataFrame) -> DataFrame:
    """Departments with ``dept_rank``: 1 for the lowest ``dept_no`` (codes are unique)."""
    rank = F.row_number().over(Window.orderBy("dept_no"))
    return departments.select("dept_no", "dept_name").withColumn("dept_rank", rank.cast("long"))


def assignment_summary(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per person in ``dept_emp``.

    ``spell_rows`` counts their rows, ``open_spells`` their open rows (unknown codes
    included), ``open_known_spells`` their open rows with a known code, and
    ``latest_known`` is the struct ``(dept_no, dept_name, to_date)`` of their latest
    known spell: latest ``to_date`` (NULL last), then lowest ``dept_no``. People with
    no known spell have a NULL ``latest_known``.
    """
    ranked = ranked_departments(departments)
    spells = dept_emp.select("emp_no", "dept_no", "to_date").join(ranked, "dept_no", "left")
    packed = F.when(
        F.col("dept_rank").isNotNull(),
        F.shiftleft(_date_code("to_date"), _DEPT_BITS) + ((1 << _DEPT_BITS) - 1 - F.col("dept_rank")),
    )
    people = spells.groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("spell_rows"),
        F.count_if(is_open("to_date")).alias("open_spells"),
        F.count_if(is_open("to_date") & F.col("dept_rank").isNotNull()).alias("open_known_spells"),
        F.max(packed).alias("_latest"),
    )
    latest_rank = (1 << _DEPT_BITS) - 1 - F.col("_latest").bitwiseAND(F.lit((1 << _DEPT_BITS) - 1))
    people = people.withColumn("_rank", F.when(F.col("_latest").isNotNull(), latest_rank))
    people = people.join(
        ranked.select(F.col("dept_rank").alias("_rank"), "dept_no", "dept_name"), "_rank", "left"
    )
    latest = F.when(
        F.col("_latest").isNotNull(),
        F.struct(
            F.col("dept_no"),
            F.col("dept_name"),
            _date_decode(F.shiftright(F.col("_latest"), _DEPT_BITS)).alias("to_date"),
        ),
    )
    return people.select("emp_no", "spell_rows", "open_spells", "open_known_spells", latest.alias("latest_known"))


def pay_summary(salaries: DataFrame) -> DataFrame:
    """One row per person in ``salaries``.

    ``pay_rows`` and ``open_pay_rows`` count rows; ``latest_pay`` is the struct
    ``(to_date, salary)`` of the latest row: latest ``to_date`` (open is latest, NULL
    lowest), then highest ``salary`` (NULL lowest); ``last_pay_end`` is the latest
    non-null end date.
    """
    salary_code = F.coalesce(F.col("salary").cast("long") + ((1 << 31) + 1), F.lit(0).cast("long"))
    packed = F.shiftleft(_date_code("to_date"), _SALARY_BITS) + salary_code
    people = salaries.groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("pay_rows"),
        F.count_if(is_open("to_date")).alias("open_pay_rows"),
        F.max(packed).alias("_latest"),
        F.max("to_date").alias("last_pay_end"),
    )
    code = F.col("_latest").bitwiseAND(F.lit((1 << _SALARY_BITS) - 1))
    latest = F.struct(
        _date_decode(F.shiftright(F.col("_latest"), _SALARY_BITS)).alias("to_date"),
        F.when(code > 0, code - ((1 << 31) + 1)).cast("int").alias("salary"),
    )
    return people.select("emp_no", "pay_rows", "open_pay_rows", latest.alias("latest_pay"), "last_pay_end")


def _pay_from(day: str = "from_date") -> Column:
    """A pay row's start and salary in one long that sorts by start, then salary."""
    return F.shiftleft(_date_code(day), _SALARY_BITS) + (F.col("salary").cast("long") + ((1 << 31) + 1))


def _packed_salary(code: Column) -> Column:
    return (code.bitwiseAND(F.lit((1 << _SALARY_BITS) - 1)) - ((1 << 31) + 1)).cast("int")


def first_salary(salaries: DataFrame) -> DataFrame:
    """Each person's known salary with the earliest start (ties: the lowest)."""
    known = salaries.where(F.col("salary").isNotNull())
    first = known.groupBy("emp_no").agg(F.min(_pay_from()).alias("_first"))
    return first.select("emp_no", _packed_salary(F.col("_first")).alias("salary"))


def salary_on(salaries: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Per person an array ``salaries``: for each day, the known salary that started last by then (ties: the highest)."""
    known = salaries.where(F.col("salary").isNotNull())
    latest = known.groupBy("emp_no").agg(
        *[F.max(F.when(F.col("from_date") <= F.lit(d), _pay_from())).alias(f"_{k}") for k, d in enumerate(days)]
    )
    return latest.select("emp_no", F.array(*[_packed_salary(F.col(f"_{k}")) for k in range(len(days))]).alias("salaries"))


def latest_pay_per_person(salaries: DataFrame) -> DataFrame:
    """Each person's most recent pay row: latest ``to_date`` (open is latest, NULL
    lowest), then highest ``salary`` (NULL lowest), then latest ``from_date``.

    The three-part order does not fit one packed long, so this uses ``max`` over a
    struct (a sort-based aggregation that still combines map-side).
    """
    latest = F.max(F.struct("to_date", "salary", "from_date")).alias("latest")
    return salaries.groupBy("emp_no").agg(latest).select(
        "emp_no", "latest.salary", "latest.from_date", "latest.to_date"
    )


def latest_assignment_per_person(dept_emp: DataFrame, departments: DataFrame) -> DataFrame:
    """Each person's most recent spell with a known department: latest ``to_date``
    (NULL last), then lowest ``dept_no``, then latest ``from_date``."""
    key = F.struct(
        latest_first("to_date").alias("k_to"),
        F.col("dept_no"),
        latest_first("from_date").alias("k_from"),
        F.col("dept_name"),
        F.col("from_date"),
        F.col("to_date"),
    )
    spells = named_assignments(dept_emp, departments)
    return spells.groupBy("emp_no").agg(F.min(key).alias("latest")).select(
        "emp_no", "latest.dept_no", "latest.dept_name", "latest.from_date", "latest.to_date"
    )


def latest_record_per_person(dept_emp: DataFrame, salaries: DataFrame, departments: DataFrame) -> DataFrame:
    """For everyone with a known spell and a pay row: latest pay row with latest known spell."""
    spells = assignment_summary(dept_emp, departments).where(F.col("latest_known").isNotNull())
    return spells.join(pay_summary(salaries), "emp_no", "inner").select(
        "emp_no",
        F.col("latest_known.dept_name").alias("dept_name"),
        F.col("latest_pay.salary").alias("salary"),
        F.col("latest_pay.to_date").alias("pay_to_date"),
        F.col("latest_known.to_date").alias("dept_to_date"),
    )


def leavers(dept_emp: DataFrame, salaries: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per leaver with a known spell and a pay row: final pay, its end, last department."""
    spells = assignment_summary(dept_emp, departments).where(
        (F.col("open_spells") == 0) & F.col("latest_known").isNotNull()
    )
    return spells.join(pay_summary(salaries), "emp_no", "inner").select(
        "emp_no",
        F.col("latest_known.dept_name").alias("dept_name"),
        F.col("latest_pay.salary").alias("salary"),
        F.col("latest_pay.to_date").alias("to_date"),
        F.lit(1).alias("departed_employees"),
    )


def current_staff(dept_emp: DataFrame, salaries: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per pair of an open known spell and an open pay row of the same person."""
    spells = named_assignments(dept_emp.where(is_open("to_date")), departments).select("emp_no", "dept_name")
    pay = salaries.where(is_open("to_date")).select("emp_no", "salary")
    return spells.join(pay, "emp_no", "inner").select(
        "emp_no",
        "dept_name",
        "salary",
        open_date().alias("to_date"),
        F.lit(0).alias("departed_employees"),
    )


def workforce_snapshot(dept_emp: DataFrame, salaries: DataFrame, departments: DataFrame) -> DataFrame:
    """Current staff rows plus leaver rows: the input of every report."""
    return current_staff(dept_emp, salaries, departments).unionByName(leavers(dept_emp, salaries, departments))


def with_hire_date(snapshot: DataFrame, employees: DataFrame) -> DataFrame:
    """Snapshot rows of people listed in ``employees``, with their hire date."""
    return snapshot.join(employees.select("emp_no", "hire_date"), "emp_no", "inner").select(
        *SNAPSHOT_COLUMNS, "hire_date"
    )


__all__ = [
    "OPEN_DATE",
    "SNAPSHOT_COLUMNS",
    "assignment_pay_pairs",
    "assignment_summary",
    "current_staff",
    "first_salary",
    "latest_assignment_per_person",
    "latest_pay_per_person",
    "latest_record_per_person",
    "leaver_assignments",
    "leavers",
    "named_assignments",
    "open_assignments",
    "pay_summary",
    "salary_on",
    "unknown_department_assignments",
    "with_hire_date",
    "workforce_snapshot",
]
