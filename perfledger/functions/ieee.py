"""IEEE 754 arithmetic for return figures.

Spark with ANSI mode raises on a double divided by zero; the return figures of
this library follow IEEE rules instead (x/0 is a signed infinity, 0/0 is NaN),
so every division by a value that may be zero goes through these helpers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def inf() -> Column:
    """The double +Infinity as a literal column."""
    return F.lit(float("inf"))


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator by IEEE rules, without ANSI errors.

    A zero denominator gives numerator * +Infinity: a signed infinity, or NaN
    when the numerator is zero or NaN.  The sign of a zero denominator is not
    looked at; the sums that feed it start at +0.0.
    """
    return F.when(denominator == 0, numerator * inf()).otherwise(numerator / denominator)


def null_divide(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is zero."""
    return F.when(denominator != 0, numerator / denominator)


def is_finite(value: Column) -> Column:
    """True for a finite double, false for NaN and the infinities."""
    return ~F.isnan(value) & (F.abs(value) != inf())
