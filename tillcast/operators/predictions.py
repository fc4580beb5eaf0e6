"""Clean stored predictions and build reporting views for planners.

Stored predictions may contain exact duplicates and null, NaN or infinite values. After deduplication
there is one row per window, model, product and day.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import iso_year
from tillcast.functions.numeric import (
    finite_or_null,
    is_finite,
    clip_negative,
    snap_to_zero,
)
from tillcast.operators.splits import split_at

BOUNDS = ("lower_bound", "upper_bound")

# Z-score for a two-sided 80% prediction interval.
BAND_Z = 1.2816

# Minimum standard deviation, in units, so that a flat forecast still gets a non-zero interval width.
MIN_BAND_STD = 2.0


def usable(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated finite predictions with their stock code, forecast date and the given columns.

    Selecting columns explicitly prunes the rest from the scan and the shuffle.
    """
    finite_predictions = predictions.filter(is_finite("predicted_demand"))
    return finite_predictions.select(
        "stock_code", "forecast_date", "predicted_demand", *columns
    ).distinct()


def filter_scorable(predictions: DataFrame, *columns: str) -> DataFrame:
    """Apply :func:`usable` to the predictions that have a finite actual demand."""
    return usable(
        predictions.filter(is_finite("actual_demand")), "actual_demand", *columns
    )


def filter_by_models(predictions: DataFrame, *models: str) -> DataFrame:
    return predictions.filter(F.col("model_name").isin(*models))


def filter_by_window(predictions: DataFrame, window: str) -> DataFrame:
    return predictions.filter(F.col("window_name") == window)


def pivot_by_model(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Pivot to one row per product-day, with a ``<model>_prediction`` per model and the first model's actual demand.

    A single aggregation aligns the models and deduplicates, whereas joins would need several aggregations.
    """

    def get_model_value(model: str, column):
        return F.max(F.when(F.col("model_name") == model, column))

    finite_predictions = filter_by_models(predictions, *models).filter(
        is_finite("predicted_demand")
    )
    return finite_predictions.groupBy("stock_code", "forecast_date").agg(
        get_model_value(models[0], finite_or_null("actual_demand")).alias(
            "actual_demand"
        ),
        *(
            get_model_value(model, F.col("predicted_demand")).alias(
                f"{model}_prediction"
            )
            for model in models
        ),
        *(
            get_model_value(models[0], finite_or_null(bound)).alias(bound)
            for bound in BOUNDS
            if bound in predictions.columns
        ),
    )


def align_scorable_predictions(
    predictions: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return the product-days that have an actual demand and a prediction from all ``models``."""
    required_columns = ["actual_demand", *(f"{model}_prediction" for model in models)]
    return (
        pivot_by_model(predictions, models)
        .select("stock_code", "forecast_date", *required_columns)
        .dropna(subset=required_columns)
    )


def history_means(demand: DataFrame, cutoff: date) -> DataFrame:
    history, _ = split_at(demand, cutoff)
    return history.groupBy("stock_code").agg(F.avg("demand").alias("history_mean"))


def horizon_summary(
    predictions: DataFrame, means: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute the forecast total, mean and standard deviation per model, product and horizon."""
    step = F.row_number().over(
        Window.partitionBy("stock_code", "model_name").orderBy("forecast_date")
    )
    # Partitioning by product alone lets the window, the aggregation and the join share one shuffle.
    forecast_steps = (
        usable(predictions, "model_name")
        .repartition("stock_code")
        .withColumn("step", step)
    )
    summary = (
        forecast_steps.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .filter(F.col("step") <= F.col("horizon_days"))
        .groupBy("model_name", "stock_code", "horizon_days")
        .agg(
            F.count("*").cast("int").alias("forecast_days"),
            F.max("forecast_date").alias("last_date"),
            snap_to_zero(F.sum("predicted_demand")).alias("total_forecast"),
            snap_to_zero(F.avg("predicted_demand")).alias("daily_mean"),
            snap_to_zero(
                F.coalesce(F.stddev_samp("predicted_demand"), F.lit(1.0))
            ).alias("daily_std"),
        )
    )
    return summary.join(means, "stock_code", "left").select(
        *summary.columns, F.coalesce("history_mean", "daily_mean").alias("history_mean")
    )


def weekly_rollup(predictions: DataFrame) -> DataFrame:
    """Sum predicted and actual demand per model, product and ISO week."""
    week_keys = [
        iso_year("forecast_date").alias("iso_year"),
        F.weekofyear("forecast_date").alias("iso_week"),
    ]
    return (
        usable(predictions, "model_name", "actual_demand")
        .groupBy("model_name", "stock_code", *week_keys)
        .agg(
            F.min("forecast_date").alias("start_date"),
            F.max("forecast_date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("predicted_demand").alias("predicted_total"),
            F.sum(finite_or_null("actual_demand")).alias("actual_total"),
        )
    )


def band_with_history(
    forecast: DataFrame, demand: DataFrame, cutoff: date, history_days: int
) -> DataFrame:
    """Union recent demand with one model's forecast and its 80% interval, for products present in both inputs."""
    forecast_std = F.stddev_samp("predicted_demand").over(
        Window.partitionBy("stock_code")
    )
    half_width = BAND_Z * F.greatest(forecast_std, F.lit(MIN_BAND_STD))
    predicted = F.col("predicted_demand")
    forecast_rows = (
        usable(forecast, "actual_demand")
        .join(demand.select("stock_code").distinct(), "stock_code")
        .select(
            "stock_code",
            F.lit("forecast").alias("row_kind"),
            F.col("forecast_date").alias("series_date"),
            finite_or_null("actual_demand").alias("actual_demand"),
            predicted,
            clip_negative(predicted - half_width).alias("lower_bound"),
            (predicted + half_width).alias("upper_bound"),
        )
    )
    forecast_products = (
        forecast.filter(is_finite(predicted)).select("stock_code").distinct()
    )
    history_rows = (
        demand.filter(
            F.col("demand_date").between(cutoff - timedelta(days=history_days), cutoff)
        )
        .join(forecast_products, "stock_code")
        .select(
            "stock_code",
            F.lit("history").alias("row_kind"),
            F.col("demand_date").alias("series_date"),
            F.col("demand").cast("double").alias("actual_demand"),
        )
    )
    return history_rows.unionByName(forecast_rows, allowMissingColumns=True)
