"""Column expressions shared by the jobs: epoch time handling and text keys."""

from gridlake.functions.text import digits_to_hash, norm_key, norm_lower
from gridlake.functions.time import (
    epoch_ntz,
    epoch_millis_to_ntz,
    epoch_seconds,
    epoch_to_time,
    local_time,
    plausible_millis,
    with_year_month,
    year_month_columns,
)

__all__ = [
    "epoch_ntz",
    "digits_to_hash",
    "epoch_millis_to_ntz",
    "epoch_seconds",
    "epoch_to_time",
    "local_time",
    "norm_key",
    "norm_lower",
    "plausible_millis",
    "with_year_month",
    "year_month_columns",
]
