"""Aggregate and ratio expressions for report metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(value: Column | str) -> Column:
    """Return the mean as a double. On decimal columns, ``avg`` would round it to a few decimal places."""
    return safe_divide(F.sum(value), count(value))


def relative_change(current: Column, previous: Column) -> Column:
    """Return ``current / previous - 1``, or null if ``previous`` is 0."""
    return safe_divide(current, previous) - 1


def change_direction(change: Column) -> Column:
    """Return ``increase`` if the change is positive, ``decrease`` if zero or negative, and null if null."""
    return when(change > 0, "increase").when(change <= 0, "decrease")
