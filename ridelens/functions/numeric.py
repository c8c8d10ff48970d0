"""Null handling and safe division. Missing values are always represented as null; operators never return NaN."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through sums."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def finite_or_zero(value: ColumnOrName) -> Column:
    """Return the value as a double if it is finite, otherwise 0."""
    return finite_or_null(value).otherwise(0.0)


def fill_zero(value: ColumnOrName) -> Column:
    """Replace null and NaN with 0, preserving infinities."""
    return F.coalesce(nan_to_null(value), F.lit(0.0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without raising in ANSI mode: x/0 is infinity with the sign of x, and 0/0 is null."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    return nan_to_null(
        F.when(denominator == 0, numerator * math.inf).otherwise(
            numerator / denominator
        )
    )


def mean(value: ColumnOrName) -> Column:
    """Aggregate: return the mean of the non-null values, or null if they include both +inf and -inf."""
    return nan_to_null(F.avg(value))


def spread(value: ColumnOrName) -> Column:
    """Aggregate: return the sample standard deviation, or null for fewer than two values or any infinite value."""
    return nan_to_null(F.stddev_samp(value))


def total(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def weighted_sum(values: Iterable[ColumnOrName], weights: Iterable[float]) -> Column:
    """Return the dot product of columns and constant weights."""
    return sum(
        (
            as_column(value) * float(weight)
            for value, weight in zip(values, weights, strict=True)
        ),
        F.lit(0.0),
    )


def logistic(log_odds: ColumnOrName) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-as_column(log_odds)))
