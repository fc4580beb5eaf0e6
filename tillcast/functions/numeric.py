"""Numeric expressions with explicit handling of null, NaN, infinity and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName, as_column

# Added to denominators that may be zero.
EPSILON = 1e-8

# Absolute values below this threshold are treated as floating-point error.
NOISE_FLOOR = 1e-9


def is_finite(column: ColumnOrName) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity. Never returns null."""
    value = as_column(column)
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def finite_or_null(column: ColumnOrName) -> Column:
    return F.when(is_finite(column), as_column(column))


def clip_negative(column: ColumnOrName) -> Column:
    """Clip negative values to zero, preserving nulls."""
    value = as_column(column)
    return F.when(value < 0, 0.0).otherwise(value)


def snap_to_zero(column: ColumnOrName) -> Column:
    value = as_column(column)
    return F.when(F.abs(value) < NOISE_FLOOR, 0.0).otherwise(value)


def null_to_zero(column: ColumnOrName) -> Column:
    return F.coalesce(column, F.lit(0))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning zero for empty or all-null input."""
    return null_to_zero(F.sum(column))


def array_sum(values: ColumnOrName) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return null_to_zero(F.try_divide(numerator, denominator))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(100.0 * as_column(numerator), denominator)


def ceil_units(column: ColumnOrName) -> Column:
    """Round up to whole units, without letting floating-point error add an extra unit."""
    return F.ceil(F.round(column, 6))


def round_relative(column: ColumnOrName, precision: float) -> Column:
    """Round to a logarithmic grid with a relative error of at most ``precision``."""
    step = 2 * math.log1p(precision)
    return null_to_zero(
        F.signum(column) * F.exp(F.rint(F.log(F.abs(column)) / step) * step)
    )


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Scale ``[min_value, max_value]`` to ``[0, 1]``, returning zero if the bounds are equal."""
    return ratio_or_zero(value - min_value, max_value - min_value)


def min_max_inverse(scaled: Column, min_value: Column, max_value: Column) -> Column:
    return scaled * (max_value - min_value) + min_value
