"""Numeric expressions that are exact on 64-bit integers and tolerate missing or invalid metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    lit,
    pmod,
    regr_slope,
    when,
)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down even for negative values."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding up."""
    return floor_div(value + (divisor - 1), divisor)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array's non-null elements, or null if there are none."""
    return aggregate(
        values,
        lit(None).cast("bigint"),
        lambda acc, x: coalesce(acc + x, acc, x),
    )


def regression_slope(y: Column, x: Column, negligible: float) -> Column:
    """Aggregate function: return the least-squares slope of ``y`` against ``x``.

    Returns 0 if the absolute slope is below ``negligible``. Measure ``x`` from a nearby origin,
    because a large constant offset causes floating-point precision loss.
    """
    slope = regr_slope(y, x)
    return when(F.abs(slope) < negligible, 0.0).otherwise(slope)
