"""Means and rates computed from integer totals. A zero denominator returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers exactly and round to two decimal places, with ties away from zero.

    A floating-point mean can fall on either side of a rounding tie, depending on the order in which
    partitions were summed. Integer totals and decimal division make the result deterministic.
    """
    quotient = F.try_divide(
        numerator.cast("decimal(19, 0)"), denominator.cast("decimal(19, 0)")
    )
    return F.round(quotient, 2).cast("double")


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_ratio(part * 100, total)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``."""
    return F.try_divide(part * 100.0, total)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. The result is exact at any magnitude."""
    return F.call_function("div", dividend, F.lit(divisor))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
