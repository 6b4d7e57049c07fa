"""Exact rounding of money ratios.

Amounts are decimal(18,2). A ratio such as a mean or a total in billions is
rounded half away from zero on the exact quotient: the numerator is scaled
to an integer number of output units and divided with integral division,
so no intermediate rounding can push a value across a half.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column | int, scale: int) -> Column:
    """round(num / den, scale), half away from zero, as a double.

    num is a decimal or integer column; den a positive count or constant.
    NULL when num is NULL or den is 0.
    """
    den_c = den if isinstance(den, Column) else F.lit(Decimal(den))
    den_d = den_c.cast("decimal(38,0)")
    scaled = num.cast("decimal(38,2)") * F.lit(Decimal(10**scale))
    twice_mag = F.abs(scaled) * F.lit(Decimal(2)) + den_d
    q = F.call_function("div", twice_mag, den_d * F.lit(Decimal(2)))
    q = F.when(den_d != 0, q)
    signed = F.when(scaled < 0, -q).otherwise(q)
    return signed.cast("double") / F.lit(float(10**scale))


def mean_2(total: Column, count: Column) -> Column:
    """Mean of money rounded to 2 places: round(sum / count, 2)."""
    return round_ratio(total, count, 2)


def per_unit(total: Column, unit: int, scale: int) -> Column:
    """round(total / unit, scale) exactly, e.g. unit 10**9 for billions."""
    return round_ratio(total, unit, scale)


def billions(total: Column, scale: int) -> Column:
    return per_unit(total, 10**9, scale)


def millions(total: Column, scale: int) -> Column:
    return per_unit(total, 10**6, scale)


def exact_sum(c: Column) -> Column:
    """Sum of a double amount column, exact and independent of row order.

    Each amount is converted to a decimal with twelve places before adding,
    which keeps its own digits; the total is returned as a double.
    Summing doubles directly would vary in the last digits with the order
    in which partitions are combined.
    """
    return F.sum(c.cast("decimal(38,12)")).cast("double")


def exact_mean(c: Column) -> Column:
    """Mean of a double amount column from an exact sum."""
    return (F.sum(c.cast("decimal(38,12)")) / F.count(c)).cast("double")
