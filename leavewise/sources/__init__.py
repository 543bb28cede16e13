"""Input tables: reading the HR extracts with a schema check."""

from leavewise.sources.hr import (
    HR_TABLE_NAMES,
    REQUIRED_COLUMNS,
    HRTables,
    SchemaMismatch,
    check_schema,
    from_frames,
    load_hr_tables,
    read_table,
    table_row_counts,
)

__all__ = [
    "HR_TABLE_NAMES",
    "REQUIRED_COLUMNS",
    "HRTables",
    "SchemaMismatch",
    "check_schema",
    "from_frames",
    "load_hr_tables",
    "read_table",
    "table_row_counts",
]
