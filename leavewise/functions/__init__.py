"""Scalar column expressions: the open marker, rates, labels and tenure."""

from leavewise.functions.columns import (
    BAND_LABELS,
    OPEN_DATE,
    band_label,
    completed_years,
    exact_difference,
    is_open,
    latest_first,
    mean_half_up,
    open_date,
    open_flag,
    pct_half_up,
)

__all__ = [
    "BAND_LABELS",
    "OPEN_DATE",
    "band_label",
    "completed_years",
    "exact_difference",
    "is_open",
    "latest_first",
    "mean_half_up",
    "open_date",
    "open_flag",
    "pct_half_up",
]
