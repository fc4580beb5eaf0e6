"""Stock levels and stockout risk, based on the mean and standard deviation of forecast daily demand."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numeric import snap_to_zero, ceil_units

# A risk level applies when either the surge factor or the coefficient of variation reaches its threshold.
HIGH_SURGE, HIGH_VARIATION = 1.3, 1.0
MEDIUM_SURGE, MEDIUM_VARIATION = 1.1, 0.5
RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")

# Keeps both ratios finite for products with near-zero demand.
DEMAND_EPSILON = 1e-4


def z_score(service_level: float) -> float:
    """How many standard deviations of demand the stock must cover for a service level."""
    if not 0.5 <= service_level < 1:
        raise ValueError(f"The service level must lie in [0.5, 1), not {service_level}")
    return NormalDist().inv_cdf(service_level)


def safety_stock(daily_std: Column, lead_days: Column, z: Column) -> Column:
    """Return the units needed to cover above-average demand during the lead time."""
    return ceil_units(z * daily_std * F.sqrt(lead_days))


def required_stock(days: Column, daily_mean: Column, safety_units: Column) -> Column:
    """Return expected demand over ``days`` plus safety stock, rounded up to whole units."""
    return ceil_units(days * daily_mean + safety_units)


def surge_factor(daily_mean: Column, history_mean: Column) -> Column:
    """Return the ratio of forecast to historical demand, or 1 if historical demand is zero."""
    return F.when(history_mean == 0, 1.0).otherwise(
        snap_to_zero(daily_mean / (history_mean + DEMAND_EPSILON))
    )


def variation(daily_mean: Column, daily_std: Column) -> Column:
    """Return the coefficient of variation of the forecast."""
    return F.when(daily_mean == 0, 0.0).otherwise(
        snap_to_zero(daily_std / (daily_mean + DEMAND_EPSILON))
    )


def risk_level(surge: Column, demand_cv: Column) -> Column:
    high, medium, low = RISK_LEVELS
    return (
        F.when((surge >= HIGH_SURGE) | (demand_cv >= HIGH_VARIATION), high)
        .when((surge >= MEDIUM_SURGE) | (demand_cv >= MEDIUM_VARIATION), medium)
        .otherwise(low)
    )


def risk_rank(level: Column) -> Column:
    """Return a sort key that puts the highest risk first."""
    return F.array_position(F.lit(list(RISK_LEVELS)), level)
