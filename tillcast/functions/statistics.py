"""Expressions for comparing two samples."""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numeric import EPSILON

# Enough terms for each series below to reach double precision in the range where it is used (x < 1 or x >= 1).
SERIES_TERMS = 5


def mean_shift_pct(reference_mean: Column, current_mean: Column) -> Column:
    return (
        100 * F.abs(current_mean - reference_mean) / (F.abs(reference_mean) + EPSILON)
    )


def kolmogorov_tail(x: Column) -> Column:
    """Return the upper-tail probability of the limiting Kolmogorov distribution.

    The usual alternating series converges slowly near zero, so its theta-function form is used there.
    """
    terms = range(1, SERIES_TERMS + 1)
    x_squared = x * x
    alternating = reduce(
        add, ((-1) ** (k - 1) * F.exp(-2 * k * k * x_squared) for k in terms)
    )
    theta = reduce(
        add, (F.exp(-(((2 * k - 1) * math.pi) ** 2) / (8 * x_squared)) for k in terms)
    )
    return (
        F.when(x_squared <= 0, 1.0)
        .when(x < 1, 1 - math.sqrt(2 * math.pi) / x * theta)
        .otherwise(2 * alternating)
    )


def ks_p_value(statistic: Column, first_size: Column, second_size: Column) -> Column:
    """Return the asymptotic p-value of the two-sample Kolmogorov-Smirnov test, or 1 if either sample is empty."""
    effective_size = F.try_divide(
        first_size.cast("double") * second_size, first_size + second_size
    )
    return F.coalesce(kolmogorov_tail(statistic * F.sqrt(effective_size)), F.lit(1.0))
