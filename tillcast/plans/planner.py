"""Views and CSV exports of stored forecasts for the planner dashboard."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.numeric import clip_negative
from tillcast.operators import inventory, predictions
from tillcast.plans.inputs import read_demand
from tillcast.settings import (
    PRODUCTION_MODEL,
    DEFAULT_STOCK_POLICY,
    TRAINING_CUTOFF,
    StockPolicy,
)
from tillcast.sources.extracts import read_extracts, write_extracts
from tillcast.sources.outputs import OutputFolder, new_run_id
from tillcast.sources.tables import read_table

HORIZONS = (7, 14, 21, 28, 30)


def publish_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    models: Sequence[str] = (
        "production",
        "additive",
        "sequence",
        "boosted",
        "baseline",
        "retired",
    ),
) -> DataFrame:
    """Export every model's holdout predictions as CSV to the run directory, then read back those for ``models``.

    Republishing a run overwrites only that run's extracts.
    """
    outputs = OutputFolder.at(spark, output_dir).for_run(run_id or new_run_id())
    write_extracts(outputs, read_table(spark, data_dir, "holdout_predictions"))
    return read_extracts(outputs, models)


def forecast_horizon_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = HORIZONS,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Summarise forecasts by model, product and horizon, including each product's historical mean demand."""
    history_means = predictions.history_means(read_demand(spark, data_dir), cutoff)
    return predictions.horizon_summary(
        read_table(spark, data_dir, "holdout_predictions"), history_means, horizons
    )


def horizon_stock_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    horizons: Sequence[int] = HORIZONS,
    cutoff: date = TRAINING_CUTOFF,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
) -> DataFrame:
    """Compute stock levels and stockout risk by model, product and horizon.

    The values are derived from :func:`forecast_horizon_summary`, so they use the sample standard deviation and
    can be slightly higher than those in the inventory plan. Negative means are clipped to zero.
    """
    summary = forecast_horizon_summary(
        spark, data_dir, horizons=horizons, cutoff=cutoff
    )
    profile = summary.withColumns(
        {name: clip_negative(name) for name in ("daily_mean", "history_mean")}
    )
    return inventory.with_stockout_risk(
        inventory.with_stock_levels(profile, policy)
    ).select(
        "model_name",
        "stock_code",
        "horizon_days",
        *inventory.STOCK_LEVEL_COLUMNS,
        "surge_factor",
        "variation",
        "risk_level",
    )


def forecast_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily forecasts and actuals by model, product and ISO week."""
    return predictions.weekly_rollup(read_table(spark, data_dir, "holdout_predictions"))


def forecast_band_with_history(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = PRODUCTION_MODEL,
    cutoff: date = TRAINING_CUTOFF,
    history_days: int = 60,
) -> DataFrame:
    """Return each product's recent demand and its forecast with an 80% prediction interval, for charting."""
    forecast = predictions.filter_by_models(
        read_table(spark, data_dir, "holdout_predictions"), model
    )
    return predictions.band_with_history(
        forecast, read_demand(spark, data_dir), cutoff, history_days
    )
