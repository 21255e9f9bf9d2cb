"""Numeric expressions that handle invalid doubles the same way with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Results this close to zero are treated as floating-point rounding error.
ZERO_TOLERANCE = 1e-12


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so the upper bound excludes it.
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_positive(value: Column | str) -> Column:
    """Return true if the value is finite and positive. The result is never null."""
    value = as_column(value)
    return value.isNotNull() & (value > 0.0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), as_column(value))


def log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute ``ln(numerator / denominator)``, propagating NaN.

    Returns null if either input is null, the denominator is zero or the ratio is not positive.
    """
    return F.log(F.try_divide(numerator, denominator))


def snap_to_zero(value: Column | str) -> Column:
    """Replace values within ``ZERO_TOLERANCE`` of zero with exactly zero."""
    value = as_column(value)
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def clamp(value: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def pearson(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    """Compute the Pearson correlation from population covariance and variances.

    Returns null if either variance is zero, whereas the built-in ``corr`` raises in ANSI mode.
    """
    return F.try_divide(covariance, F.sqrt(variance_a) * F.sqrt(variance_b))


def correlation(a: str, b: str) -> Column:
    """Return an aggregate expression for the Pearson correlation of two non-null columns."""
    return pearson(F.covar_pop(a, b), F.var_pop(a), F.var_pop(b))
