"""Generic DataFrame operators the reports are built from."""

from leavewise.operators.bands import ntile_band_counts, ntile_bands, ntile_bands_window, ntile_of_rank
from leavewise.operators.keep import drop_result, has_checkpoint_dir, keep_result
from leavewise.operators.rates import band_gap, departure_counts, people_in, with_rate

__all__ = [
    "band_gap",
    "departure_counts",
    "drop_result",
    "has_checkpoint_dir",
    "keep_result",
    "ntile_band_counts",
    "ntile_bands",
    "ntile_bands_window",
    "ntile_of_rank",
    "people_in",
    "with_rate",
]
