"""Numeric column expressions that handle null and non-finite values."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(is_finite(value), value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute exact integer floor division. The divisor must be positive."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def pooled_moments(
    count: Column, mean: Column, variance: Column
) -> tuple[Column, Column]:
    """Return aggregates that combine per-group statistics into the overall mean and population variance."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * count) / F.sum(count)

    # Cap the between-group variance so rounding error can't exceed what the range of the means allows.
    max_variance = F.pow((F.max(mean) - F.min(mean)) / 2, 2)
    between_variance = F.least(
        F.abs(weighted_mean(mean * mean) - F.pow(weighted_mean(mean), 2)), max_variance
    )
    return weighted_mean(mean), weighted_mean(variance) + between_variance
