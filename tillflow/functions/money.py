"""Money conversion as the store does it: float to two places by truncation.

The wire carries prices as JSON floats. The store keeps ``decimal(9,2)`` and
converts by multiplying by 100 in double precision and dropping the fraction,
so 19.99 becomes 19.98 (19.99 * 100 is 1998.9999999999998). The rounding mode
``half_up`` is offered for stores that round instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schemas import MONEY

# Largest number of cents a decimal(9,2) holds.
MAX_CENTS = 999_999_999


def cents(x: Column, rounding: str = "truncate") -> Column:
    """Whole cents of a double, null when they do not fit ``decimal(9,2)``."""
    scaled = x.cast("double") * F.lit(100.0)
    if rounding == "truncate":
        whole = F.when(F.abs(scaled) < F.lit(MAX_CENTS + 1.0), scaled.cast("bigint"))
    elif rounding == "half_up":
        r = F.round(scaled, 0)
        whole = F.when(F.abs(r) <= F.lit(float(MAX_CENTS)), r.cast("bigint"))
    else:
        raise ValueError(f"unknown rounding {rounding!r}")
    return whole


def overflows(x: Column, rounding: str = "truncate") -> Column:
    """True for a present number whose cents exceed ``decimal(9,2)``."""
    return x.isNotNull() & cents(x, rounding).isNull()


def to_money(x: Column, rounding: str = "truncate") -> Column:
    """Double to ``decimal(9,2)``; null when missing or out of range."""
    return (cents(x, rounding).cast("decimal(18,0)") / F.lit(100)).cast(MONEY)
