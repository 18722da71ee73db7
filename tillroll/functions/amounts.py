"""Sums, means and modes of money, quantities and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    when,
)

# Tolerance for the floating-point error left when sales and refunds cancel out.
_EPSILON = 1e-9


def round_to_cents(amount: Column | str) -> Column:
    """Round the amount to two decimal places."""
    return F.round(amount, 2)


def sum_or_zero(values: Column | str) -> Column:
    """Return the sum of a group, or 0 if it has no non-null values."""
    return coalesce(F.sum(values), lit(0.0))


def safe_mean(total: Column, count: Column) -> Column:
    """Compute a mean from a sum and count, returning null for a zero count and exactly 0 if the values cancel out."""
    mean = try_divide(total, count)
    return when(F.abs(mean) <= _EPSILON, 0.0).otherwise(mean)


def mean(values: Column | str) -> Column:
    """Return the mean of a group, or exactly 0 if its values cancel out."""
    return safe_mean(F.sum(values), F.count(values))


def weighted_mode(value: Column | str, count_col: str) -> Column:
    """Return the non-null value with the highest precomputed count in a group, breaking ties by lowest value."""
    value = col(value) if isinstance(value, str) else value
    return F.min(
        when(value.isNotNull(), struct(-col(count_col), value.alias("value")))
    )["value"]


def array_sum(values: Column) -> Column:
    """Sum an array's elements. Like SQL SUM, this skips nulls and returns null if no values remain."""
    return aggregate(
        values,
        lit(None).cast("double"),
        lambda acc, value: coalesce(acc + value, acc, value),
    )
