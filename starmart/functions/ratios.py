"""Exact rounding of ratios.

Reports show shares such as ``round(100 * a / b, 2)`` rounded half away from zero.
Dividing decimals first and rounding afterwards rounds twice, and rounding a double
depends on its binary value, so both can differ from the exact result in the last place.
These helpers round the exact rational value with integral division instead.
"""

from __future__ import annotations

import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, places: int = 2, scale: int = 1) -> Column:
    """``round(scale * numerator / denominator, places)`` half away from zero, as a double.

    Null when the denominator is zero or null.  Operands must be integers or decimals.
    """
    factor = F.lit(scale * 10 ** places)
    num = F.abs(numerator) * factor * 2
    den = F.abs(denominator)
    whole = F.call_function("div", num + den, den * 2)
    sign = F.signum(numerator) * F.signum(denominator)
    value = whole.cast("double") * sign / F.lit(float(10 ** places))
    return F.when(denominator != 0, value).cast("double")


def percent(part: Column, whole: Column) -> Column:
    """``round(100 * part / whole, 2)`` half away from zero, as a double."""
    return round_ratio(part, whole, places=2, scale=100)


def rounded_quotient(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``round(numerator / denominator, places)`` half away from zero, as an exact decimal.

    Null when the denominator is zero or null.  Operands must be integers or decimals.
    """
    num, den = F.abs(numerator) * F.lit(10 ** places) * 2, F.abs(denominator)
    whole = F.call_function("div", num + den, F.when(den != 0, den * 2)).cast("decimal(28,0)")
    negative = (numerator < 0) != (denominator < 0)
    unit = F.lit(decimal.Decimal(1).scaleb(-places))
    return (F.when(negative, -whole).otherwise(whole) * unit).cast(f"decimal(28,{places})")
