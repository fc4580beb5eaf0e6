"""Baseline forecasts that need no training, used to benchmark the trained models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import (
    array_sum,
    clip_negative,
    null_to_zero,
    snap_to_zero,
)
from tillcast.operators.series import last_history_date, last_values

SEASON_DAYS = 7
AVERAGE_WINDOWS = (7, 14, 28)

# Window of the moving average used in ensembles and as the fallback for models with insufficient history.
BASELINE_WINDOW = 28

# Maximum lookback of the default baselines, in rows.
MEMORY_ROWS = max(SEASON_DAYS, *AVERAGE_WINDOWS)


def _constant_forecast(level: Column) -> Column:
    return F.array_repeat(clip_negative(level), F.size("targets"))


def recent_mean(window: int) -> Column:
    """Return the mean demand of a packed series' last ``window`` history rows, or of all rows if there are fewer."""
    recent_demand = last_values(F.col("history.demand"), window)
    return F.try_divide(array_sum(recent_demand), F.size(recent_demand))


def moving_average(window: int) -> Column:
    """Predict the recent mean for every target day of a packed series."""
    if window < 1:
        raise ValueError(f"A moving average needs at least one row, not {window}")
    return _constant_forecast(recent_mean(window))


def naive() -> Column:
    """Predict the last observed value for every target day."""
    return moving_average(1)


def seasonal_naive(season_length: int = SEASON_DAYS) -> Column:
    """Repeat the last ``season_length`` rows cyclically, falling back to the last value if the history is shorter."""

    def get_seasonal_lag(target: Column) -> Column:
        phase = F.pmod(
            F.datediff(target["demand_date"], last_history_date()) - 1, season_length
        )
        return clip_negative(F.element_at("history", phase - season_length)["demand"])

    return F.when(
        F.size("history") >= season_length, F.transform("targets", get_seasonal_lag)
    ).otherwise(naive())


def flat_baselines(windows: Sequence[int] = AVERAGE_WINDOWS) -> dict[str, Column]:
    """Return the naive and moving average forecasts, keyed by model name."""
    return {
        "naive": naive(),
        **{f"ma_{window}": moving_average(window) for window in windows},
    }


def linear_trend(history: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Extrapolate each product's least-squares trend; ``intercept`` is its value on the product's first day.

    The fit is a plain aggregation, so only a few sums per product are shuffled.
    """
    day_offset = F.datediff("demand_date", F.lit(cutoff))
    slope = null_to_zero(F.regr_slope("demand", day_offset))
    trends = history.groupBy("stock_code").agg(
        snap_to_zero(slope).alias("slope"),
        snap_to_zero(
            F.avg("demand") - slope * (F.avg(day_offset) - F.min(day_offset))
        ).alias("intercept"),
        F.min("demand_date").alias("first_date"),
        (F.max(day_offset) - F.min(day_offset)).alias("last_t"),
    )
    return trends.withColumn(
        "t", F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon))
    ).select(
        "stock_code",
        F.date_add("first_date", F.col("t")).alias("forecast_date"),
        "slope",
        "intercept",
        clip_negative(
            snap_to_zero(F.col("intercept") + F.col("slope") * F.col("t"))
        ).alias("predicted_demand"),
    )
