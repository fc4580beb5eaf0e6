"""Feature engineering jobs that build training tables from daily demand."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import features, series
from tillcast.operators.features import LAGS, ROLLING_WINDOWS
from tillcast.operators.splits import split_at
from tillcast.plans.inputs import read_demand
from tillcast.settings import TRAINING_CUTOFF


def lag_rolling_features(
    spark: SparkSession,
    data_dir: str,
    *,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Add demand lags, rolling means and rolling standard deviations per product-day, using prior days only."""
    return features.with_lag_and_rolling_features(
        read_demand(spark, data_dir), lags, windows
    )


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS
) -> DataFrame:
    """Build the training matrix for tabular forecasters: calendar, lag and rolling features per product-day."""
    return features.build_training_matrix(read_demand(spark, data_dir), lags, windows)


def scaled_demand(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Apply min-max scaling (fitted on training data) and a log transform to each series, and invert both."""
    return features.scale_by_history(read_demand(spark, data_dir), cutoff)


def lookback_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    lookback: int = 30
) -> DataFrame:
    """Build sliding input windows over each scaled training series, with the next value as the target."""
    history, _ = split_at(read_demand(spark, data_dir), cutoff)
    return features.lookback_windows(
        features.scaled_series(series.pack_series(history, cutoff)), lookback
    )
