"""Evaluate stored forecasts against actual demand."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.accuracy import METRICS
from tillcast.operators import blending, performance, predictions, scoring
from tillcast.operators.splits import split_at
from tillcast.plans.inputs import read_demand
from tillcast.session import checkpoint, run_concurrently
from tillcast.settings import (
    HORIZON_DAYS,
    MONITORING_PERIODS,
    TRAINING_CUTOFF,
    VALIDATION_WINDOW,
)
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import read_table

# The promotion_decision columns that downstream readers depend on, and the schema of promotion_metrics.
DECISION_SCHEMA = (
    "products bigint, improvement_pct double, decision string, active_model string"
)
PROMOTION_STATUS_SCHEMA = (
    "model_name string, holdout_mae double, holdout_rmse double, status string"
)


def _read_scorable_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.filter_scorable(
        read_table(spark, data_dir, "holdout_predictions"), "model_name"
    )


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model's holdout predictions per product, using error metrics that handle zero demand."""
    scores = scoring.score_products(
        _read_scorable_holdout(spark, data_dir), metrics=list(METRICS)
    )
    return scores.select("model_name", "stock_code", "scored_days", *METRICS)


def model_leaderboard(
    spark: SparkSession, data_dir: str, *, baseline: str = "baseline"
) -> DataFrame:
    """Rank the stored models by holdout error and report each model's improvement over the baseline."""
    return scoring.rank_models(
        scoring.leaderboard(_read_scorable_holdout(spark, data_dir)), baseline
    )


def publish_decision(
    outputs: OutputFolder, decision: DataFrame, min_improvement_pct: float
) -> None:
    """Write ``promotion_metrics`` as CSV and the ``promotion_decision`` as JSON."""
    record = decision.withColumn("required_improvement_pct", F.lit(min_improvement_pct))
    run_concurrently(
        outputs.spark,
        lambda: outputs.write_csv(
            "promotion_metrics", scoring.model_promotion_status(decision)
        ),
        lambda: outputs.write_json("promotion_decision", record),
    )


def promotion_decision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    min_improvement_pct: float = scoring.MIN_IMPROVEMENT_PCT,
) -> DataFrame:
    """Decide whether to promote the candidate model to production, and write the decision with its metrics.

    Both models are evaluated on the same dates, for products with a full forecast horizon and enough history.
    """
    history, _ = split_at(read_demand(spark, data_dir), cutoff)
    eligible_products = (
        history.groupBy("stock_code")
        .count()
        .filter(F.col("count") >= scoring.MIN_EVALUATION_HISTORY)
    )
    aligned_predictions = predictions.align_scorable_predictions(
        read_table(spark, data_dir, "holdout_predictions"), scoring.ROLES
    )
    evaluation_set = scoring.take_first_days(aligned_predictions, horizon).join(
        eligible_products, "stock_code"
    )
    decision = checkpoint(scoring.decide_promotion(evaluation_set, min_improvement_pct))
    publish_decision(OutputFolder.at(spark, output_dir), decision, min_improvement_pct)
    return decision


def model_performance_status(
    spark: SparkSession,
    data_dir: str,
    *,
    degraded_pct: float = performance.DEGRADED_PCT,
    critical_pct: float = performance.CRITICAL_PCT,
) -> DataFrame:
    """Classify each model in each backtest window as healthy, degraded or critical, based on its volume error."""
    return performance.rate_models(
        read_table(spark, data_dir, "backtest_predictions"), degraded_pct, critical_pct
    )


def blend_performance_review(
    spark: SparkSession,
    data_dir: str,
    *,
    window: str = VALIDATION_WINDOW,
    strict_end: date = MONITORING_PERIODS.current_end,
) -> DataFrame:
    """Evaluate the equal-weight blend's accuracy in one backtest window, overall and across its complete weeks."""
    backtest = predictions.filter_by_window(
        read_table(spark, data_dir, "backtest_predictions"), window
    )
    mean_prediction = (F.col("additive_prediction") + F.col("sequence_prediction")) / 2
    blended = predictions.align_scorable_predictions(
        backtest, blending.BLENDED_MODELS
    ).withColumn("predicted_demand", mean_prediction)
    return performance.review_forecast(blended, strict_end)


def weekly_portfolio_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's catalogue-wide volume error per backtest week, and the mean across weeks."""
    return performance.weekly_volume_errors(
        read_table(spark, data_dir, "backtest_predictions")
    )
