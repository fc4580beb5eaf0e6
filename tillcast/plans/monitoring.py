"""Drift monitoring for inputs, predictions and accuracy. This module does not train or replace models."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import (
    ColumnOrName,
    as_struct_subquery,
    as_array_subquery,
    literal_struct,
)
from tillcast.operators import drift, performance, validation
from tillcast.operators.catalogue import filter_to_scope
from tillcast.operators.daily_demand import repartition_by_product
from tillcast.operators.drift import DRIFT_THRESHOLD
from tillcast.operators.predictions import filter_by_models
from tillcast.plans.evaluation import blend_performance_review
from tillcast.plans.inputs import read_demand
from tillcast.session import checkpoint, run_concurrently
from tillcast.settings import (
    ALL_PRODUCTS,
    FIRST_WINDOW,
    MONITORING_PERIODS,
    VALIDATION_WINDOW,
    MonitoringPeriods,
    ProductScope,
)
from tillcast.sources.outputs import OutputFolder, new_run_id
from tillcast.sources.tables import (
    has_table,
    create_literal_df,
    mistyped_columns,
    read_table,
)


def monitoring_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: MonitoringPeriods = MONITORING_PERIODS,
    scope: ProductScope = ALL_PRODUCTS,
) -> DataFrame:
    """Build the reference and current feature sets that drift monitoring compares."""
    return drift.monitored_features(
        filter_to_scope(read_demand(spark, data_dir), scope), periods
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: MonitoringPeriods = MONITORING_PERIODS,
    scope: ProductScope = ALL_PRODUCTS,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute the exact drift score of each forecasting feature and write the report as CSV."""
    dataset = monitoring_dataset(spark, data_dir, periods=periods, scope=scope)
    scores = checkpoint(drift.feature_scores(dataset, threshold=threshold))
    OutputFolder.at(spark, output_dir).write_csv(
        "feature_drift", drift.drift_report(scores, threshold)
    )
    return scores


def approx_feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: MonitoringPeriods = MONITORING_PERIODS,
    threshold: float = DRIFT_THRESHOLD,
    max_error: float = 0.002,
) -> DataFrame:
    """Estimate each feature's drift score to within ``max_error``, binning values to reduce shuffle size."""
    dataset = monitoring_dataset(spark, data_dir, periods=periods)
    return drift.estimated_feature_scores(dataset, max_error, threshold=threshold)


def feature_shift_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: MonitoringPeriods = MONITORING_PERIODS,
) -> DataFrame:
    """Compare each monitored feature's mean and standard deviation between the reference and current periods."""
    return drift.shift_statistics(monitoring_dataset(spark, data_dir, periods=periods))


def feature_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: MonitoringPeriods = MONITORING_PERIODS,
) -> DataFrame:
    """Count the feature values that monitoring imputes with zero, since heavy imputation can look like drift."""
    return drift.undefined_feature_counts(
        repartition_by_product(read_demand(spark, data_dir)), periods
    )


def product_demand_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: MonitoringPeriods = MONITORING_PERIODS,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Score demand drift per product to identify the products causing a catalogue-wide alert."""
    return drift.product_drift_scores(read_demand(spark, data_dir), periods, threshold)


def prediction_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    reference_window: str = FIRST_WINDOW,
    current_window: str = VALIDATION_WINDOW,
    significance: float = drift.SIGNIFICANCE,
) -> DataFrame:
    """Compare each model's prediction distributions in two backtest windows with a Kolmogorov-Smirnov test."""
    backtest = read_table(spark, data_dir, "backtest_predictions")
    return drift.prediction_ks_tests(
        backtest, reference_window, current_window, significance
    )


def _monitor_inputs(
    outputs: OutputFolder,
    data_dir: str,
    periods: MonitoringPeriods,
    scope: ProductScope,
    threshold: float,
) -> list[DataFrame]:
    """Persist and return a data quality audit of all rows in both periods, and feature drift scores for ``scope``."""
    demand = read_demand(outputs.spark, data_dir)

    def audit_data_quality() -> DataFrame:
        type_mismatches = mistyped_columns(outputs.spark, data_dir, "demand_history")
        return validation.audit_against_reference(
            *drift.split_periods(demand, periods), mistyped=type_mismatches
        )

    def score_feature_drift() -> DataFrame:
        return drift.compare_features(
            drift.monitored_features(filter_to_scope(demand, scope), periods),
            threshold=threshold,
        )

    return run_concurrently(
        outputs.spark,
        lambda: outputs.step("steps/audit", audit_data_quality),
        lambda: outputs.step("steps/feature_scores", score_feature_drift),
    )


def _monitor_predictions(
    outputs: OutputFolder,
    data_dir: str,
    periods: MonitoringPeriods,
    window: str,
    model: str,
) -> list[DataFrame]:
    """Persist and return the KS test and accuracy review, or return unpersisted placeholders if no backtest exists."""
    spark = outputs.spark
    if not has_table(spark, data_dir, "backtest_predictions"):
        drift_placeholder = {
            "drift_detected": False,
            "status": "PREDICTION_DRIFT_UNAVAILABLE",
        }
        accuracy_placeholder = {"performance_status": performance.ACTUALS_PENDING}
        return [
            create_literal_df(
                spark, [drift_placeholder], "drift_detected boolean, status string"
            ),
            create_literal_df(
                spark,
                [accuracy_placeholder],
                "mean_weekly_ape_pct double, performance_status string",
            ),
        ]

    def run_ks_test() -> DataFrame:
        backtest = filter_by_models(
            read_table(spark, data_dir, "backtest_predictions"), model
        )
        return drift.prediction_ks_tests(backtest, FIRST_WINDOW, window)

    def evaluate_accuracy() -> DataFrame:
        return blend_performance_review(
            spark, data_dir, window=window, strict_end=periods.current_end
        )

    return run_concurrently(
        spark,
        lambda: outputs.step("steps/prediction_test", run_ks_test),
        lambda: outputs.step("steps/accuracy", evaluate_accuracy),
    )


def weekly_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    periods: MonitoringPeriods = MONITORING_PERIODS,
    scope: ProductScope = ALL_PRODUCTS,
    threshold: float = DRIFT_THRESHOLD,
    drift_share: float = drift.DRIFT_SHARE,
    window: str = VALIDATION_WINDOW,
    model: str = "additive",
    max_weekly_ape_pct: float | None = None,
) -> DataFrame:
    """Audit input data quality, measure drift and accuracy, and recommend whether to retrain.

    Each run writes to its own directory: the ``feature_drift`` table, a ``drift_summary``, a
    ``quality_summary`` and the nested ``governance`` record. Rerunning with the same ``run_id`` reuses
    completed steps.

    Dataset drift is flagged when at least ``drift_share`` of the features score above ``threshold`` for the
    products in ``scope``. Accuracy is evaluated on the backtest ``window``, where the predictions of ``model`` are also
    tested for drift. If ``max_weekly_ape_pct`` is set, a mean weekly APE above it also counts as degraded accuracy.
    The audit fails if a column's stored type differs from the declared schema.
    """
    run_id = run_id or new_run_id()
    outputs = OutputFolder.at(spark, output_dir).for_run(run_id)
    settings = {
        **asdict(periods),
        "scope": scope,
        "threshold": threshold,
        "window": window,
        "model": model,
    }
    outputs.pin_settings("monitoring_settings", settings)

    (audit, feature_metrics), (ks_result, accuracy) = run_concurrently(
        spark,
        lambda: _monitor_inputs(outputs, data_dir, periods, scope, threshold),
        lambda: _monitor_predictions(outputs, data_dir, periods, window, model),
    )
    scores = feature_metrics.drop(*drift.MOMENTS)
    statistics = feature_metrics.select("feature_name", *drift.MOMENTS)
    monitoring_results = audit.select(
        F.lit(run_id).alias("run_id"),
        F.current_timestamp().alias("created_at"),
        literal_struct(asdict(periods)).alias("periods"),
        F.lit(window).alias("window_name"),
        F.struct("*").alias("quality"),
        as_struct_subquery(drift.drift_summary(scores, drift_share)).alias(
            "feature_drift"
        ),
        as_struct_subquery(ks_result).alias("prediction_drift"),
        as_struct_subquery(accuracy).alias("performance"),
    )
    verdict = performance.governance_verdict(
        F.col("quality.status") == "PASS",
        F.col("feature_drift.dataset_drift"),
        performance.is_accuracy_degraded(F.col("performance"), max_weekly_ape_pct),
    )
    governance_record = checkpoint(monitoring_results.withColumn("verdict", verdict))
    run_concurrently(
        spark,
        lambda: outputs.write_csv(
            "feature_drift", drift.drift_report(scores, threshold)
        ),
        lambda: outputs.write_json(
            "drift_summary", governance_record.select("feature_drift.*")
        ),
        lambda: outputs.write_json(
            "quality_summary",
            audit.withColumn("feature_statistics", as_array_subquery(statistics)),
        ),
        lambda: outputs.write_json("governance", governance_record),
    )
    return governance_record.select(*governance_columns())


def governance_columns() -> list[ColumnOrName]:
    """Return the summary columns of a ``governance`` record."""
    return [
        "quality.reference_rows",
        "quality.current_rows",
        "feature_drift.drifted_features",
        "feature_drift.dataset_drift",
        F.coalesce("prediction_drift.drift_detected", F.lit(False)).alias(
            "predictions_drifted"
        ),
        "performance.performance_status",
        "performance.mean_weekly_ape_pct",
        "verdict.governance_status",
        "verdict.recommendation",
        "verdict.alert_level",
    ]
