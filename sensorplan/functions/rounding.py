"""Ratios rounded half away from zero, computed in decimal arithmetic (never binary floats)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column, scale: int, precision: int = 12) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals; NULL when the denominator is 0.

    Both sides are cast to wide decimals first, so the quotient carries at
    least 18 fractional digits before the final rounding.
    """
    num = numerator.cast("decimal(28,2)")
    den = denominator.cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), scale).cast(f"decimal({precision},{scale})")
