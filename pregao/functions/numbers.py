"""Lenient number parsing for amounts and ids sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. NaN, infinities, thousands
# separators and decimal commas are not numbers here.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_LONG_LIMIT = 9.2e18


def parse_double(c: Column) -> Column:
    """Text read as a finite double, else NULL."""
    d = F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def amount_or_zero(c: Column) -> Column:
    """Silver amount rule: the double, with 0.0 for anything missing or unreadable."""
    return F.coalesce(parse_double(c), F.lit(0.0))


def id_or_zero(c: Column) -> Column:
    """Silver id rule: the number with its fraction dropped toward zero, else 0."""
    d = parse_double(c)
    return F.coalesce(F.when(F.abs(d) < _LONG_LIMIT, d.cast("long")), F.lit(0).cast("long"))
