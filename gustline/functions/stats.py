"""Aggregates and small numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    lit,
    stddev_samp,
    when,
)


def mean(value: Column | str) -> Column:
    """Compute the mean, with no floating-point error when all values are equal."""
    min_value = F.min(value)
    return when(min_value == F.max(value), min_value).otherwise(avg(value))


def stddev(value: Column | str) -> Column:
    """Compute the sample standard deviation, returning exactly 0 when all values are equal.

    Merging partial aggregates of equal values can yield 1e-17 instead of 0. Dividing by that
    would inflate scores and flag turbines with identical readings.
    """
    is_constant = (F.min(value) == F.max(value)) & (count(value) > 1)
    return when(is_constant, 0.0).otherwise(stddev_samp(value))


def sum_where(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 rather than null if none match."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return coalesce(F.sum(value), lit(0))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Perform integer ceiling division. Exact for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor)) + (dividend % divisor > 0).cast(
        "bigint"
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
