"""Per-product forecast scoring, model ranking, and model promotion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.accuracy import mae, get_metric, rmse
from tillcast.functions.numeric import EPSILON, percent

LEADERBOARD_METRICS = ("mae", "rmse", "mape", "smape")

# Errors that are equal after rounding to this many decimal places share a rank.
RANKING_DECIMALS = 6

ROLES = ("production", "candidate")
PROMOTED = "PROMOTED_NEW_MODEL"
REJECTED = "REJECTED_RETAIN_PRODUCTION"

# Promotion criteria: the percent error reduction to exceed, and the history a product needs to be evaluated.
MIN_IMPROVEMENT_PCT = 2.0
MIN_EVALUATION_HISTORY = 60


def score_products(
    predictions: DataFrame,
    keys: Sequence[str] = ("model_name",),
    metrics: Sequence[str] = LEADERBOARD_METRICS,
) -> DataFrame:
    """Compute error metrics for ``predicted_demand`` against ``actual_demand``, grouped by product and ``keys``."""
    actual = F.col("actual_demand")
    predicted = F.col("predicted_demand")
    metric_exprs = (get_metric(name)(actual, predicted).alias(name) for name in metrics)
    return (
        predictions.filter(actual.isNotNull() & predicted.isNotNull())
        .groupBy("stock_code", *keys)
        .agg(F.count("*").alias("scored_days"), *metric_exprs)
    )


def mean_scores(
    scores: DataFrame,
    keys: Sequence[str] = ("model_name",),
    metrics: Sequence[str] = LEADERBOARD_METRICS,
) -> DataFrame:
    """Average the per-product scores, weighting products equally regardless of sales volume."""
    return scores.groupBy(*keys).agg(
        F.count("*").alias("products"), *(F.avg(name).alias(name) for name in metrics)
    )


def leaderboard(
    predictions: DataFrame, keys: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Return each model's error metrics, averaged across products."""
    return mean_scores(score_products(predictions, keys), keys)


def sort_by_mae(leaderboard_df: DataFrame) -> DataFrame:
    return leaderboard_df.orderBy("mae", "model_name")


def rank_models(leaderboard_df: DataFrame, baseline: str) -> DataFrame:
    """Add the MAE rank (``place``), a ``best_rmse`` flag and the percent MAE improvement over ``baseline``.

    The windows are unpartitioned, which is safe because the input has only one row per model.
    """
    mae_window, rmse_window = (
        Window.orderBy(F.round(metric, RANKING_DECIMALS)) for metric in ("mae", "rmse")
    )
    unbounded_window = mae_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    baseline_mae = F.max(F.when(F.col("model_name") == baseline, F.col("mae"))).over(
        unbounded_window
    )
    return leaderboard_df.select(
        "model_name",
        F.rank().over(mae_window).alias("place"),
        *leaderboard_df.drop("model_name").columns,
        (F.rank().over(rmse_window) == 1).alias("best_rmse"),
        percent(baseline_mae - F.col("mae"), baseline_mae).alias("gain_pct"),
    )


def best_model_summary(leaderboard_df: DataFrame, baseline: str) -> DataFrame:
    """Return one nested row with the lowest-MAE model, its improvement over ``baseline``, and all model scores."""
    baseline_mae = F.max(F.when(F.col("model_name") == baseline, F.col("mae")))
    model_struct = F.struct("mae", *leaderboard_df.drop("mae").columns)
    return leaderboard_df.agg(
        F.min(model_struct).alias("best_model"),
        F.lit(baseline).alias("baseline"),
        percent(baseline_mae - F.min("mae"), baseline_mae).alias(
            "gain_over_baseline_pct"
        ),
        F.sort_array(F.collect_list(model_struct)).alias("models"),
    )


def take_first_days(predictions: DataFrame, days: int) -> DataFrame:
    """Return the first ``days`` rows per product, dropping products with fewer rows."""
    product_window = Window.partitionBy("stock_code").orderBy("forecast_date")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_used = (F.row_number().over(product_window) <= days) & (
        F.count("*").over(unbounded_window) >= days
    )
    return predictions.withColumn("is_used", is_used).filter("is_used").drop("is_used")


def decide_promotion(
    predictions: DataFrame, min_improvement_pct: float = MIN_IMPROVEMENT_PCT
) -> DataFrame:
    """Compare ``production_prediction`` with ``candidate_prediction`` and return a single-row promotion decision.

    The candidate is promoted only if it reduces MAE by more than ``min_improvement_pct`` percent.
    The production model is retained if there is nothing to compare.
    """
    metric_exprs = {
        f"{role}_{metric.__name__}": metric(
            F.col("actual_demand"), F.col(f"{role}_prediction")
        )
        for role in ROLES
        for metric in (mae, rmse)
    }
    product_scores = predictions.groupBy("stock_code").agg(
        *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    improvement_pct = (
        100
        * (F.col("production_mae") - F.col("candidate_mae"))
        / (F.col("production_mae") + EPSILON)
    )
    is_promoted = improvement_pct > min_improvement_pct
    return mean_scores(product_scores, [], list(metric_exprs)).withColumns(
        {
            "improvement_pct": improvement_pct,
            "decision": F.when(is_promoted, PROMOTED).otherwise(REJECTED),
            "active_model": F.when(is_promoted, "candidate").otherwise("production"),
        }
    )


def model_promotion_status(decision: DataFrame) -> DataFrame:
    """Unpivot a promotion decision into one row per model, with its holdout errors and status."""
    inactive_statuses = {"production": "SUPERSEDED", "candidate": "REJECTED_CHALLENGER"}
    model_structs = (
        F.struct(
            F.lit(role).alias("model_name"),
            F.col(f"{role}_mae").alias("holdout_mae"),
            F.col(f"{role}_rmse").alias("holdout_rmse"),
            F.when(F.col("active_model") == role, "ACTIVE_PRODUCTION")
            .otherwise(inactive_statuses[role])
            .alias("status"),
        )
        for role in ROLES
    )
    return decision.select(F.inline(F.array(*model_structs)))
