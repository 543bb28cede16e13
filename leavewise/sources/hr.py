"""Read the four HR extracts and check their schemas.

Each table is read as Parquet from ``<path>/<name>.parquet``. Only the declared
columns are checked; other columns may exist and are left to Catalyst's column
pruning, so a report that needs two columns reads two columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns each report relies on, with the Spark type they must have.
REQUIRED_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "employees": {"emp_no": T.LongType(), "hire_date": T.DateType()},
    "departments": {"dept_no": T.StringType(), "dept_name": T.StringType()},
    "dept_emp": {"emp_no": T.LongType(), "dept_no": T.StringType(), "to_date": T.DateType()},
    "salaries": {"emp_no": T.LongType(), "salary": T.IntegerType(), "to_date": T.DateType()},
    "exits": {"emp_no": T.LongType(), "exit_date": T.DateType(), "reason": T.StringType()},
    "dept_emp_changes": {
        "emp_no": T.LongType(), "dept_no": T.StringType(), "from_date": T.DateType(), "to_date": T.DateType(),
        "batch_no": T.LongType(),
    },
    "salary_changes": {
        "emp_no": T.LongType(), "salary": T.IntegerType(), "from_date": T.DateType(), "to_date": T.DateType(),
        "batch_no": T.LongType(),
    },
}

#: Columns some reports read in addition (period starts), checked when present.
OPTIONAL_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "dept_emp": {"from_date": T.DateType()},
    "salaries": {"from_date": T.DateType()},
}

HR_TABLE_NAMES = ("employees", "departments", "dept_emp", "salaries")


class SchemaMismatch(ValueError):
    """Raised when an input table lacks a required column or has it with another type."""


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` unchanged if it carries the columns ``table`` needs, else raise."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for column, wanted in REQUIRED_COLUMNS[table].items():
        if column not in fields:
            raise SchemaMismatch(f"table {table}: missing column {column} ({wanted.simpleString()})")
        if fields[column] != wanted:
            raise SchemaMismatch(
                f"table {table}: column {column} is {fields[column].simpleString()}, "
                f"expected {wanted.simpleString()}"
            )
    for column, wanted in OPTIONAL_COLUMNS.get(table, {}).items():
        if column in fields and fields[column] != wanted:
            raise SchemaMismatch(
                f"table {table}: column {column} is {fields[column].simpleString()}, "
                f"expected {wanted.simpleString()}"
            )
    return df


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one extract from ``<path>/<table>.parquet`` and check its schema."""
    return check_schema(spark.read.parquet(f"{path.rstrip('/')}/{table}.parquet"), table)


@dataclass(frozen=True)
class HRTables:
    """The four inputs of the study, each a checked DataFrame."""

    employees: DataFrame
    departments: DataFrame
    dept_emp: DataFrame
    salaries: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in HR_TABLE_NAMES}


def load_hr_tables(spark: SparkSession, path: str) -> HRTables:
    """Read and check ``employees``, ``departments``, ``dept_emp`` and ``salaries`` under ``path``."""
    return HRTables(**{name: read_table(spark, path, name) for name in HR_TABLE_NAMES})


def from_frames(
    employees: DataFrame, departments: DataFrame, dept_emp: DataFrame, salaries: DataFrame
) -> HRTables:
    """Wrap DataFrames built elsewhere (a catalog, a stream batch, a test) after checking them."""
    return HRTables(
        employees=check_schema(employees, "employees"),
        departments=check_schema(departments, "departments"),
        dept_emp=check_schema(dept_emp, "dept_emp"),
        salaries=check_schema(salaries, "salaries"),
    )


def table_row_counts(tables: HRTables) -> DataFrame:
    """One row per input table: ``table_name`` and ``row_count`` (repeats and nulls counted)."""
    parts = [
        tables.as_dict()[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in HR_TABLE_NAMES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
