"""Column expressions for report metrics: means, percentages and buckets.

Metrics are rounded half away from zero. Spark rounds a double using its decimal string
representation, so a metric is exact whenever its numerator and denominator are exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, rint, try_divide, when

from legwork.schemas import ON_TIME_MINUTES

_FIXED_POINT_SCALE = 1e6


def is_on_time(delay_col: str = "ArrDelay") -> Column:
    """Return whether the delay is at or below the on-time threshold."""
    return col(delay_col) <= ON_TIME_MINUTES


def is_late(delay_col: str = "ArrDelay") -> Column:
    """Return whether the delay exceeds the on-time threshold."""
    return col(delay_col) > ON_TIME_MINUTES


def fixed_point_sum(value: Column | str) -> Column:
    """Sum values in fixed-point units (millionths) to avoid floating-point summation error.

    Summing doubles such as 0.1 accumulates an error that depends on row order, which can push a
    mean across a rounding tie or a threshold. Values with up to six decimal places scale to whole
    numbers. Summing those is far cheaper than decimal arithmetic, and exact while the unscaled
    total stays below 9e9. Beyond that, precision matches an ordinary sum of doubles.
    """
    value = col(value) if isinstance(value, str) else value
    scaled = value * _FIXED_POINT_SCALE
    rounded = rint(scaled)
    return F.sum(when(rounded / _FIXED_POINT_SCALE == value, rounded).otherwise(scaled))


def mean_from_fixed_point_sum(total: Column, count: Column) -> Column:
    """Compute the mean from a :func:`fixed_point_sum` of ``count`` values; null if count is 0."""
    return try_divide(total, count * _FIXED_POINT_SCALE)


def exact_mean(value: Column | str) -> Column:
    """Aggregate non-null values into a mean that is independent of row order."""
    return mean_from_fixed_point_sum(fixed_point_sum(value), F.count(value))


def rounded_mean(value: Column | str, digits: int = 2) -> Column:
    """Aggregate non-null values into a rounded mean, or null if there are none."""
    return F.round(exact_mean(value), digits)


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the unrounded fraction (0-1) of all rows matching a condition."""
    return try_divide(count_if(condition), F.count("*"))


def percent(part: Column, total: Column, digits: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return F.round(try_divide(part * 100.0, total), digits)


def percent_where(condition: Column, digits: int = 2) -> Column:
    """Return an aggregate for the rounded percentage of all rows matching a condition."""
    return percent(count_if(condition), F.count("*"), digits)


def bucketize(value: Column | str, boundaries: Sequence[float]) -> Column:
    """Return the bucket index: the number of boundaries <= ``value``, or null for a null value."""
    value = col(value) if isinstance(value, str) else value
    return sum(((value >= boundary).cast("int") for boundary in boundaries), lit(0))
