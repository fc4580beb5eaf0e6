"""Catalogue-wide forecast accuracy metrics and the resulting monitoring verdict."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.accuracy import bias_pct, mae, mape, rmse
from tillcast.functions.columns import literal_struct
from tillcast.functions.dates import week_number
from tillcast.functions.numeric import EPSILON, null_to_zero, total
from tillcast.operators.predictions import filter_scorable

HEALTHY = "PERFORMANCE_HEALTHY"
DEGRADED = "PERFORMANCE_DEGRADED"
CRITICAL = "PERFORMANCE_CRITICAL"
INSUFFICIENT_DATA = "INSUFFICIENT_DATA"
ACTUALS_PENDING = "ACTUALS_PENDING"

# Total volume error thresholds, in percent, above which a forecast is degraded or critical.
DEGRADED_PCT, CRITICAL_PCT = 10.0, 20.0

# Number of full weeks in a 30-day window.
REVIEW_WEEKS = 4

VERDICT_FIELDS = ("governance_status", "recommendation", "alert_level", "rationale")
VERDICT_BLOCKED = (
    "CRITICAL_SCHEMA_FAILURE",
    "BLOCKED_DATA_QUALITY_ISSUE",
    "CRITICAL",
    "The input failed its audit, so nothing can be said about the model until it is repaired.",
)
VERDICT_RETRAIN = (
    "RETRAINING_RECOMMENDED",
    "MANUAL_RETRAINING_ADVISORY",
    "WARNING",
    "The inputs have drifted and accuracy has suffered. Someone should review and retrain.",
)
VERDICT_DRIFT_ALERT = (
    "DRIFT_ALERT_PERFORMANCE_STABLE",
    "RETAIN_PRODUCTION_MODEL",
    "INFO",
    "The inputs have drifted, but no loss of accuracy has been seen.",
)
VERDICT_HEALTHY = (
    "MONITORING_HEALTHY",
    "RETAIN_PRODUCTION_MODEL",
    "NORMAL",
    "The inputs are sound and have not drifted.",
)


def performance_status(
    volume_error_pct: Column,
    degraded_pct: float = DEGRADED_PCT,
    critical_pct: float = CRITICAL_PCT,
) -> Column:
    return (
        F.when(volume_error_pct.isNull(), INSUFFICIENT_DATA)
        .when(volume_error_pct > critical_pct, CRITICAL)
        .when(volume_error_pct > degraded_pct, DEGRADED)
        .otherwise(HEALTHY)
    )


def is_accuracy_degraded(
    review: Column, max_weekly_ape_pct: float | None = None
) -> Column:
    """Check whether a review is degraded or critical, or its mean weekly APE exceeds the optional threshold."""
    is_degraded = review["performance_status"].isin(DEGRADED, CRITICAL)
    if max_weekly_ape_pct is None:
        return is_degraded
    return is_degraded | (
        null_to_zero(review["mean_weekly_ape_pct"]) > max_weekly_ape_pct
    )


def governance_verdict(
    is_input_valid: Column, has_drift: Column, is_degraded: Column
) -> Column:
    """Return a struct of :data:`VERDICT_FIELDS`. Drift alone never warrants retraining, as it may be seasonal."""

    def to_verdict_struct(values: Sequence[str]) -> Column:
        return literal_struct(dict(zip(VERDICT_FIELDS, values)))

    return (
        F.when(~is_input_valid, to_verdict_struct(VERDICT_BLOCKED))
        .when(has_drift & is_degraded, to_verdict_struct(VERDICT_RETRAIN))
        .when(has_drift, to_verdict_struct(VERDICT_DRIFT_ALERT))
        .otherwise(to_verdict_struct(VERDICT_HEALTHY))
    )


def _volume_aggregates() -> list[Column]:
    return [
        F.sum("actual_demand").alias("actual_total"),
        F.sum("predicted_demand").alias("predicted_total"),
    ]


def _bias() -> Column:
    return bias_pct(F.col("actual_total"), F.col("predicted_total"))


def rate_models(
    predictions: DataFrame,
    degraded_pct: float = DEGRADED_PCT,
    critical_pct: float = CRITICAL_PCT,
) -> DataFrame:
    """Compute bias, error metrics, tracking signal and status per model and backtest window."""
    actual = F.col("actual_demand")
    predicted = F.col("predicted_demand")
    bias = bias_pct(F.sum(actual), F.sum(predicted))
    keys = ("window_name", "model_name")
    return (
        filter_scorable(predictions, *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("sample_count"),
            *_volume_aggregates(),
            bias.alias("bias_pct"),
            F.abs(bias).alias("volume_error_pct"),
            *(
                metric(actual, predicted).alias(metric.__name__)
                for metric in (mae, rmse, mape)
            ),
            (
                (F.sum(predicted) - F.sum(actual)) / (mae(actual, predicted) + EPSILON)
            ).alias("tracking_signal"),
            performance_status(F.abs(bias), degraded_pct, critical_pct).alias(
                "performance_status"
            ),
        )
    )


def weekly_volume_errors(
    predictions: DataFrame, num_weeks: int = REVIEW_WEEKS
) -> DataFrame:
    """Compute the weekly catalogue-wide volume error and its mean per model and backtest window.

    Errors across products and days offset each other within a week, but not across weeks.
    """
    keys = ("window_name", "model_name")
    window_starts = predictions.groupBy("window_name").agg(
        F.min("forecast_date").alias("window_start")
    )
    daily_totals = (
        filter_scorable(predictions, *keys)
        .groupBy(*keys, "forecast_date")
        .agg(*_volume_aggregates())
    )
    start_date = F.date_add("window_start", 7 * (F.col("week_no") - 1))
    weekly_totals = (
        daily_totals.join(window_starts, "window_name")
        .withColumn("week_no", week_number("forecast_date", "window_start"))
        .filter(F.col("week_no") <= num_weeks)
        .groupBy(
            *keys,
            "week_no",
            start_date.alias("start_date"),
            F.date_add(start_date, 6).alias("end_date"),
        )
        .agg(*(F.sum(name).alias(name) for name in ("actual_total", "predicted_total")))
        .withColumn("ape_pct", F.abs(_bias()))
    )
    return weekly_totals.withColumn(
        "mean_weekly_ape_pct",
        null_to_zero(F.avg("ape_pct").over(Window.partitionBy(*keys))),
    )


def review_forecast(
    predictions: DataFrame, strict_end: date, num_weeks: int = REVIEW_WEEKS
) -> DataFrame:
    """Summarise a single forecast's accuracy in one row: overall, up to ``strict_end``, and by week.

    Predictions are aggregated by day first, so the unpartitioned window processes only one row per forecast day.
    """
    abs_error = F.abs(F.col("actual_demand") - F.col("predicted_demand"))
    daily_totals = predictions.groupBy("forecast_date").agg(
        F.count("*").alias("rows"),
        F.sum(abs_error).alias("error"),
        *_volume_aggregates(),
    )
    first_day = F.min("forecast_date").over(Window.partitionBy())
    # Dates after strict_end get a null week number.
    week_no = F.when(
        F.col("forecast_date") <= strict_end, week_number("forecast_date", first_day)
    )
    weekly_totals = (
        daily_totals.withColumn("week_no", week_no)
        .groupBy("week_no")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows", "error", "actual_total", "predicted_total")
            )
        )
    )
    bias = bias_pct(F.sum("actual_total"), F.sum("predicted_total"))
    in_strict_period = F.col("week_no").isNotNull()
    strict_totals = (
        F.sum(F.when(in_strict_period, F.col(name)))
        for name in ("actual_total", "predicted_total")
    )
    return weekly_totals.agg(
        total("rows").alias("sample_count"),
        (F.sum("error") / F.sum("rows")).alias("mae"),
        bias.alias("bias_pct"),
        F.abs(bias).alias("volume_error_pct"),
        F.abs(bias_pct(*strict_totals)).alias("strict_volume_error_pct"),
        null_to_zero(
            F.avg(F.when(F.col("week_no") <= num_weeks, F.abs(_bias())))
        ).alias("mean_weekly_ape_pct"),
        performance_status(F.abs(bias)).alias("performance_status"),
    )
