"""Exact arithmetic on point values.

Points are doubles with at most four decimal places. Row-wise sums use doubles and round back to four
places; aggregations use decimals. As a result, sums are independent of row order, equal totals compare
equal, and negative zero never occurs.

Extreme values, such as a mistyped 1e300, overflow the decimal type. They are not rejected or modified,
but summed separately as doubles, which have no fractional digits to lose at that magnitude.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, struct, when

# The sum of ten billion such values still fits the widest decimal, so a typo cannot fail a job with an overflow.
MAX_DECIMAL_POINTS = 1e23

# From this magnitude, doubles lack the precision for four decimal places, so rounding is skipped.
_ROUNDING_LIMIT = 1e11


def to_decimal_points(points: Column | str) -> Column:
    """Cast points to decimal, or return 0 if too large. Adding :func:`overflow_points` restores the input."""
    return (
        when(F.abs(points) > MAX_DECIMAL_POINTS, 0.0)
        .otherwise(_to_column(points))
        .cast("decimal(28, 4)")
    )


def overflow_points(points: Column | str) -> Column:
    """Return the points if their magnitude exceeds :data:`MAX_DECIMAL_POINTS`, otherwise 0."""
    return when(F.abs(points) > MAX_DECIMAL_POINTS, _to_column(points)).otherwise(0.0)


def points_comparison_key(points: Column | str) -> Column:
    """Return a null-safe key for comparing points to four decimal places."""
    return struct(
        to_decimal_points(points).alias("exact"),
        overflow_points(points).alias("oversized"),
    )


def points_equal(left: Column | str, right: Column | str) -> Column:
    """Test equality by :func:`points_comparison_key`. Identical values skip the expensive decimal cast."""
    return _to_column(left).eqNullSafe(_to_column(right)) | (
        points_comparison_key(left) == points_comparison_key(right)
    )


def from_decimal_points(decimal_points: Column | str) -> Column:
    """Cast decimal points back to double."""
    return _to_column(decimal_points).cast("double")


def add_points(*terms: Column | str) -> Column:
    """Return the exact sum of the terms, or null if any term is null."""
    return _round_points(reduce(operator.add, map(_to_column, terms)))


def subtract_points(left: Column | str, right: Column | str) -> Column:
    """Return the exact difference, or null if either operand is null."""
    return _round_points(_to_column(left) - _to_column(right))


def sum_points(points: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of the non-null values."""
    return from_decimal_points(F.sum(to_decimal_points(points))) + F.sum(
        overflow_points(points)
    )


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def _round_points(points: Column) -> Column:
    return when(
        F.abs(points) < _ROUNDING_LIMIT, rint(points * 1e4) / 1e4 + 0.0
    ).otherwise(points)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
