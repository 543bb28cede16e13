"""Structured Streaming jobs over the HR histories."""

from leavewise.streaming.department_rates import (
    department_totals,
    history_events,
    history_stream,
    new_run_folder,
    read_department_rates,
    run_to_completion,
    start_department_rates,
)

__all__ = [
    "department_totals",
    "history_events",
    "history_stream",
    "new_run_folder",
    "read_department_rates",
    "run_to_completion",
    "start_department_rates",
]
