"""Ratios of counts, unrounded and rounded half-up to four places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(part, whole) -> Column:
    """part / whole as a double; null when whole is 0."""
    return _col(part).cast("double") / _col(whole).cast("double")


def ratio_or_zero(part, whole) -> Column:
    """part / whole as a double, or 0.0 unless whole is positive."""
    return F.when(_col(whole) > 0, ratio(part, whole)).otherwise(F.lit(0.0))


def rate_half_up(part, whole, scale: int = 4) -> Column:
    """Exact half-up rounding of part / whole to `scale` places as decimal(10, scale).

    Computed in integers, floor((2 * 10^scale * part + whole) / (2 * whole)), so no binary
    floating-point or intermediate decimal rounding can move a tie (57 of 800 gives 0.0713).
    Counts are non-negative; a zero or null whole gives null.
    """
    unit = 10 ** scale
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    numerator = p * (2 * unit) + w
    denominator = w * 2
    quotient = F.call_function("div", numerator, F.when(w > 0, denominator))
    rounded = (quotient.cast("decimal(20,0)") / F.lit(unit).cast("decimal(20,0)")).cast(
        f"decimal(10,{scale})"
    )
    return F.when(w > 0, rounded)
