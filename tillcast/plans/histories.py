"""Monitoring and retraining run histories, built from each run's stored outputs."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.plans.evaluation import DECISION_SCHEMA, PROMOTION_STATUS_SCHEMA
from tillcast.plans.inputs import read_demand
from tillcast.plans.monitoring import governance_columns, weekly_monitoring_run
from tillcast.plans.retraining import cached_history, weekly_retraining_run
from tillcast.session import run_concurrently
from tillcast.settings import (
    MONITORING_PERIODS,
    RETRAINING_PERIODS,
    TRAINING_CUTOFF,
    backtest_cutoffs,
)
from tillcast.sources.outputs import OutputFolder

# Monitoring covers the four full weeks of each backtest window; retraining runs at the end of the window.
MONITORED_WINDOWS = tuple(backtest_cutoffs())
MONITORING_DAYS = (date(2011, 9, 8), date(2011, 10, 8), MONITORING_PERIODS.current_end)
RETRAINING_DAYS = (date(2011, 9, 10), date(2011, 10, 10), TRAINING_CUTOFF)

GOVERNANCE_SCHEMA = """
    run_id string, window_name string, periods struct<current_end: date>,
    quality struct<reference_rows: bigint, current_rows: bigint>,
    feature_drift struct<drifted_features: int, dataset_drift: boolean>,
    prediction_drift struct<drift_detected: boolean>,
    performance struct<performance_status: string, mean_weekly_ape_pct: double>,
    verdict struct<governance_status: string, recommendation: string, alert_level: string>"""
DRIFT_SCHEMA = """
    feature_name string, reference_rows bigint, current_rows bigint, drift_score double, drift_detected boolean,
    test_name string, threshold double"""
RUN_SUMMARY_SCHEMA = """
    run_id string, cutoff_date date, input struct<train_rows: bigint>, drift struct<drifted_features: int>,
    tuning_executed boolean"""


def _scheduled_run_id(run_date: date) -> str:
    return f"scheduled:{run_date}"


def _is_latest(runs: DataFrame, date_column: str) -> Column:
    return (F.col(date_column) == runs.agg(F.max(date_column)).scalar()).alias(
        "is_latest"
    )


def read_monitoring_history(
    spark: SparkSession, output_dir: str, latest_only: bool = False
) -> DataFrame:
    """Return one row per completed monitoring run, or no rows if ``output_dir`` is missing or empty."""
    outputs = OutputFolder(spark, output_dir)
    governance = outputs.read_from_runs("json", "governance", GOVERNANCE_SCHEMA)
    drift_scores = outputs.read_from_runs("csv", "feature_drift", DRIFT_SCHEMA)
    max_drift_scores = drift_scores.groupBy("run_folder").agg(
        F.max("drift_score").alias("max_drift_score")
    )
    columns = governance_columns()
    columns.insert(3, "max_drift_score")
    history = governance.join(max_drift_scores, "run_folder", "left").select(
        "run_id",
        "periods.current_end",
        "window_name",
        _is_latest(governance, "periods.current_end"),
        *columns,
    )
    return history.filter("is_latest") if latest_only else history


def monitoring_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    current_ends: Sequence[date] = MONITORING_DAYS,
    windows: Sequence[str] = MONITORED_WINDOWS,
) -> DataFrame:
    """Run monitoring for each date in ``current_ends`` and its backtest window, then return all stored results.

    Run IDs are derived from the end date, so reruns do not add duplicate rows.
    """
    outputs = OutputFolder.at(spark, output_dir)
    monitor = partial(weekly_monitoring_run, spark, data_dir, outputs.path)
    runs = (
        partial(
            monitor,
            run_id=_scheduled_run_id(day),
            periods=replace(MONITORING_PERIODS, current_end=day),
            window=window,
        )
        for day, window in dict(zip(current_ends, windows, strict=True)).items()
    )
    run_concurrently(spark, *runs)
    return read_monitoring_history(spark, outputs.path)


def read_retraining_history(
    spark: SparkSession, output_dir: str, latest_only: bool = False
) -> DataFrame:
    """Return one row per completed retraining run, or no rows if ``output_dir`` is missing or empty."""
    outputs = OutputFolder(spark, output_dir)
    summaries = outputs.read_from_runs("json", "run_summary", RUN_SUMMARY_SCHEMA)
    decisions = outputs.read_from_runs("json", "promotion_decision", DECISION_SCHEMA)
    promotion_metrics = outputs.read_from_runs(
        "csv", "promotion_metrics", PROMOTION_STATUS_SCHEMA
    )

    def get_model_value(model_name: str, column: str) -> Column:
        return F.max(F.when(F.col("model_name") == model_name, F.col(column)))

    run_metrics = promotion_metrics.groupBy("run_folder").agg(
        get_model_value("production", "holdout_mae").alias("production_mae"),
        get_model_value("candidate", "holdout_mae").alias("candidate_mae"),
        get_model_value("candidate", "status").alias("candidate_status"),
    )
    history = summaries.join(
        decisions.join(run_metrics, "run_folder"), "run_folder"
    ).select(
        "run_id",
        "cutoff_date",
        _is_latest(summaries, "cutoff_date"),
        "input.train_rows",
        "drift.drifted_features",
        "tuning_executed",
        F.col("products").alias("evaluated_products"),
        "production_mae",
        "candidate_mae",
        "improvement_pct",
        "decision",
        "candidate_status",
    )
    return history.filter("is_latest") if latest_only else history


def retraining_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoffs: Sequence[date] = RETRAINING_DAYS,
) -> DataFrame:
    """Retrain at each date in ``cutoffs``, then return all stored runs with error metrics and promotion decisions.

    All runs share one drift reference start date. Run IDs are derived from the cutoff, so reruns add no duplicates.
    """
    outputs = OutputFolder.at(spark, output_dir)
    reference_start = RETRAINING_PERIODS.reference_start
    retrain = partial(
        weekly_retraining_run,
        spark,
        data_dir,
        outputs.path,
        reference_start=reference_start,
    )
    with cached_history(read_demand(spark, data_dir)):
        run_concurrently(
            spark,
            *(
                partial(retrain, run_id=_scheduled_run_id(day), cutoff=day)
                for day in set(cutoffs)
            ),
        )
    return read_retraining_history(spark, outputs.path)
