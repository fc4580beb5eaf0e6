"""Forecast error metrics as aggregate expressions over actual and predicted demand.

All metrics handle zero demand and return zero for empty input.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numeric import EPSILON, null_to_zero, total

# Added to the denominator in mape_epsilon so that zero-demand days can be included.
MAPE_EPSILON = 1e-5

Metric = Callable[[Column, Column], Column]


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return null_to_zero(F.avg(F.abs(actual - predicted)))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    error = actual - predicted
    return null_to_zero(F.sqrt(F.avg(error * error)))


def mape(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute percentage error over days with positive demand."""
    return 100 * null_to_zero(
        F.avg(F.when(actual > 0, F.abs(actual - predicted) / actual))
    )


def mape_epsilon(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute percentage error over all days. Zero-demand days dominate the result."""
    return 100 * null_to_zero(
        F.avg(F.abs(actual - predicted) / (F.abs(actual) + MAPE_EPSILON))
    )


def smape(actual: Column, predicted: Column) -> Column:
    """Return the symmetric mean absolute percentage error, from 0 to 200."""
    denominator = F.abs(actual) + F.abs(predicted) + EPSILON
    return 100 * null_to_zero(F.avg(2 * F.abs(actual - predicted) / denominator))


def wmape(actual: Column, predicted: Column) -> Column:
    """Return total absolute error as a percentage of total demand.

    When total demand is zero, return 0 if there is no error and 100 otherwise.
    """
    demand = total(F.abs(actual))
    error = total(F.abs(actual - predicted))
    return (
        F.when(demand > 0, 100 * error / (demand + EPSILON))
        .when(error == 0, 0.0)
        .otherwise(100.0)
    )


METRICS: dict[str, Metric] = {
    "mae": mae,
    "rmse": rmse,
    "mape": mape,
    "mape_epsilon": mape_epsilon,
    "smape": smape,
    "wmape": wmape,
}


def get_metric(name: str) -> Metric:
    """Look up a metric by name (case-insensitive)."""
    if name.lower() not in METRICS:
        raise ValueError(
            f"Unknown error measure {name!r}; choose from {', '.join(METRICS)}"
        )
    return METRICS[name.lower()]


def bias_pct(actual_total: Column, predicted_total: Column) -> Column:
    """Return percentage bias (positive for over-forecasting), or null unless ``actual_total`` is positive."""
    return F.when(
        actual_total > 0, 100 * (predicted_total - actual_total) / actual_total
    )
