"""Baseline forecasting and evaluation jobs for the whole catalogue."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import baselines, catalogue, daily_demand, scoring, series
from tillcast.operators.baselines import AVERAGE_WINDOWS, MEMORY_ROWS, SEASON_DAYS
from tillcast.operators.splits import split_at
from tillcast.plans.inputs import read_demand, read_sales
from tillcast.session import cached, checkpoint
from tillcast.settings import (
    HORIZON_DAYS,
    MIN_ACTIVE_DAYS,
    TRAINING_CUTOFF,
    backtest_cutoffs,
)
from tillcast.sources import schemas
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import as_struct


def invoices_to_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    min_active_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Compute the baseline models' holdout errors across all eligible products, starting from raw invoice lines.

    Every day after ``cutoff`` is forecast from the history up to the cutoff. Writes the daily
    ``baseline_predictions`` with their actuals, and the ``baseline_leaderboard`` as CSV.
    """
    outputs = OutputFolder.at(spark, output_dir)
    models = baselines.flat_baselines()
    with cached(
        daily_demand.daily_totals(
            daily_demand.drop_null_product_or_date(read_sales(spark, data_dir))
        )
    ) as totals:
        first_date, last_date = daily_demand.date_range(totals, F.col("demand_date"))
        fill_range = (
            F.greatest(first_date, F.lit(cutoff - timedelta(days=MEMORY_ROWS - 1))),
            last_date,
        )
        eligible = catalogue.filter_eligible_products(
            totals, min_active_days, days=F.count("*")
        )
        dense = daily_demand.fill_missing_days(
            eligible, ["stock_code"], "demand_date", ["demand"], fill_range
        )
        packed = series.assert_no_holdout_leakage(
            series.pack_series(dense, cutoff), cutoff
        )
        forecasts = series.filter_history_longer_than(packed, 0).withColumns(models)
        predictions = outputs.write_table(
            "baseline_predictions",
            series.explode_model_forecasts(forecasts, list(models)),
        )
    leaderboard_df = checkpoint(scoring.leaderboard(predictions))
    outputs.write_csv("baseline_leaderboard", scoring.sort_by_mae(leaderboard_df))
    return leaderboard_df


def _read_recent_series(
    spark: SparkSession, data_dir: str, cutoff: date, horizon: int, lookback_rows: int
) -> DataFrame:
    return series.pack_history(
        series.keep_recent(read_demand(spark, data_dir), cutoff, lookback_rows),
        cutoff,
        horizon,
    )


def naive_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Generate naive (last value) and seasonal naive (last week) forecasts for every product."""
    models = {"naive": baselines.naive(), "seasonal_naive": baselines.seasonal_naive()}
    forecasts = _read_recent_series(
        spark, data_dir, cutoff, horizon, SEASON_DAYS
    ).withColumns({**models, "last_date": series.last_history_date()})
    return series.explode_model_forecasts(
        forecasts, list(models), keep=["last_date"]
    ).select(
        "stock_code",
        "model_name",
        "forecast_date",
        F.datediff("forecast_date", "last_date").alias("step_no"),
        "predicted_demand",
    )


def moving_average_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    windows: Sequence[int] = AVERAGE_WINDOWS,
) -> DataFrame:
    """Generate a moving-average forecast for every product and window length."""
    forecast_structs = (
        F.struct(
            F.lit(window).alias("window_days"),
            F.least(F.size("history"), F.lit(window)).alias("rows_used"),
            baselines.moving_average(window).alias("predictions"),
        )
        for window in windows
    )
    forecasts = _read_recent_series(
        spark, data_dir, cutoff, horizon, max(windows)
    ).select("*", F.inline(F.array(*forecast_structs)))
    return series.explode_targets(
        forecasts,
        {"predicted_demand": "predictions"},
        keep=["window_days", "rows_used"],
    ).select(
        "stock_code", "window_days", "forecast_date", "rows_used", "predicted_demand"
    )


def linear_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit a linear trend to each product's demand and extrapolate it over the horizon."""
    history, _ = split_at(read_demand(spark, data_dir), cutoff)
    return baselines.linear_trend(history, cutoff, horizon)


def baseline_product_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Score the five baseline models on the holdout for each product."""
    models = {
        **baselines.flat_baselines(),
        "seasonal_naive": baselines.seasonal_naive(),
    }
    recent = series.keep_recent(
        read_demand(spark, data_dir),
        cutoff,
        MEMORY_ROWS,
        cutoff + timedelta(days=horizon),
    )
    forecasts = series.limit_to_horizon(
        series.pack_series(recent, cutoff), horizon
    ).withColumns(models)
    predictions = series.explode_model_forecasts(forecasts, list(models))
    return scoring.score_products(
        predictions, metrics=[*scoring.LEADERBOARD_METRICS, "wmape"]
    )


def rolling_origin_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    windows: Sequence[str] = (),
) -> DataFrame:
    """Backtest the baseline models over three consecutive windows ending at ``cutoff``.

    The ``baseline_backtest`` table is partitioned by window. If ``windows`` is given, only those
    partitions are recomputed and overwritten.
    """
    all_cutoffs = backtest_cutoffs(cutoff, horizon)
    if not all_cutoffs.keys() >= set(windows):
        raise ValueError(
            f"The backtest windows are {', '.join(all_cutoffs)}, not {', '.join(windows)}"
        )
    cutoffs = {name: all_cutoffs[name] for name in windows or all_cutoffs}
    models = baselines.flat_baselines()
    recent = series.keep_recent(
        read_demand(spark, data_dir), min(cutoffs.values()), MEMORY_ROWS, cutoff
    )
    forecasts = series.filter_history_longer_than(
        series.build_backtest_series(
            series.pack_series(recent, cutoff), cutoffs, horizon
        ),
        0,
    ).withColumns(models)
    predictions = series.explode_model_forecasts(
        forecasts, list(models), keep=["window_name"]
    )
    backtest = predictions.select(*as_struct(schemas.BACKTEST_PREDICTIONS).names)
    return OutputFolder.at(spark, output_dir).replace_partitions(
        "baseline_backtest", backtest, "window_name"
    )
