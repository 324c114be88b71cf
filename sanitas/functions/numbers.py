"""Exact rounding helpers.

Means and percentages are reported to one decimal with half-up rounding.
Binary doubles misround ties (``round(23/80*100, 1)`` gives 28.7), so the
tenths are computed in integer arithmetic from the exact numerator and
denominator, then scaled to a decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tenths_half_up(num: Column, den: Column, factor: int = 1) -> Column:
    """``round(factor * num / den, 1)`` with halves away from zero, as tenths.

    Returns a bigint count of tenths, or 0 when ``den`` is 0 or NULL.
    """
    n = num.cast("bigint") * F.lit(10 * factor)
    d = den.cast("bigint")
    pos = F.call_function("div", 2 * n + d, 2 * d)
    neg = -F.call_function("div", -2 * n + d, 2 * d)
    value = F.when(n >= 0, pos).otherwise(neg)
    return F.when((d.isNull()) | (d == 0), F.lit(0).cast("bigint")).otherwise(value)


def decimal_tenths(tenths: Column, precision: int = 6) -> Column:
    """Tenths as ``decimal(precision, 1)``."""
    return (tenths.cast(f"decimal({precision},0)") / F.lit(10)).cast(f"decimal({precision},1)")


def mean_1dp(total: Column, count: Column, precision: int = 6) -> Column:
    """Mean rounded half-up to one decimal; 0 when ``count`` is 0."""
    return decimal_tenths(tenths_half_up(total, count), precision)


def percent_1dp(part: Column, whole: Column, precision: int = 4) -> Column:
    """``100 * part / whole`` rounded half-up to one decimal; 0 when empty."""
    return decimal_tenths(tenths_half_up(part, whole, 100), precision)
