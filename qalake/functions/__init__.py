"""Column-level functions: time conversion, rates and text normalisation."""

from qalake.functions.rates import rate_half_up, ratio, ratio_or_zero
from qalake.functions.time import (
    as_of_timestamp,
    epoch_to_date,
    epoch_to_timestamp,
    month_start,
    snapshot_time,
    to_utc_ntz,
)

__all__ = [
    "as_of_timestamp",
    "epoch_to_date",
    "epoch_to_timestamp",
    "month_start",
    "rate_half_up",
    "ratio",
    "ratio_or_zero",
    "snapshot_time",
    "to_utc_ntz",
]
