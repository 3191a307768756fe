"""Exact decimal helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_half_up(value: Column, type_text: str) -> Column:
    """Round a number half up into ``decimal(p,s)``; NULL when it does not fit.

    Casting a double goes through its shortest decimal text, so 2.675 rounds to 2.68.
    """
    return value.try_cast(type_text)


def fits(value: Column, rounded: Column) -> Column:
    """True when a non-null ``value`` survived rounding into its decimal type."""
    return value.isNull() | rounded.isNotNull()


def pct_of(total: Column, target: float) -> Column:
    """100 * total / target as an unrounded double."""
    return total.cast("double") * F.lit(100.0) / F.lit(float(target))


def divided_half_up(dividend: Column, divisor: Column) -> Column:
    """The nearest long to a quotient of whole numbers, halves away from zero.

    Exact for a positive ``divisor`` and products below 2^53, unlike rounding a double.
    """
    twice = F.abs(dividend) * 2 + divisor
    whole = (twice - twice % (divisor * 2)) / (divisor * 2)
    return (F.signum(dividend.cast("double")) * whole).cast("long")
