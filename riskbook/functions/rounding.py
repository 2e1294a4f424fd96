"""Rounding rules of the reports.

Two rules exist side by side: marts round exact ratios half away from zero,
scores round a double half to even after scaling (as array libraries do).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to 2 dp, in exact integers.

    floor((20000 * part + whole) / (2 * whole)) / 100 never goes through a
    binary fraction, so 23 of 160 gives 14.38 (not 14.37).  Null when whole
    is 0 or null; part and whole are non-negative counts.
    """
    part = part.cast("long")
    whole = F.when(whole.cast("long") != 0, whole.cast("long"))
    numerator = part * F.lit(20000) + whole
    denominator = whole * F.lit(2)
    # Integer floor division: the remainder is removed in exact long arithmetic.
    hundredths = (numerator - F.pmod(numerator, denominator)) / denominator
    return hundredths.cast("double") / F.lit(100.0)


def round_half_even(x: Column, digits: int) -> Column:
    """x rounded half to even to `digits` places, by scale, rint and unscale."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
