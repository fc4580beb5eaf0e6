"""Jobs that blend stored forecasts. Weight tuning always uses a validation window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numeric import clip_negative
from tillcast.operators import blending, predictions, scoring
from tillcast.operators.blending import BLENDED_MODELS, ENSEMBLE_MODELS, EQUAL_WEIGHT
from tillcast.settings import VALIDATION_WINDOW
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import read_table


def _read_validation_predictions(
    spark: SparkSession, data_dir: str, window: str
) -> DataFrame:
    return predictions.filter_by_window(
        read_table(spark, data_dir, "backtest_predictions"), window
    )


def inverse_error_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = ENSEMBLE_MODELS,
    window: str = VALIDATION_WINDOW,
    power: float = 1.0,
) -> DataFrame:
    """Weight models by inverse validation MAE. A higher ``power`` gives more weight to the best model."""
    validation = predictions.filter_scorable(
        predictions.filter_by_models(
            _read_validation_predictions(spark, data_dir, window), *models
        ),
        "model_name",
    )
    validation_errors = scoring.leaderboard(validation).select(
        "model_name", "products", F.col("mae").alias("val_mae")
    )
    return blending.inverse_error_weights(validation_errors, power=power)


def weighted_ensemble_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = ENSEMBLE_MODELS,
    window: str = VALIDATION_WINDOW,
) -> DataFrame:
    """Combine stored holdout forecasts weighted by inverse validation error, keeping the component predictions."""
    weights = blending.collect_model_weights(
        inverse_error_weights(spark, data_dir, models=models, window=window), models
    )
    holdout = predictions.filter_by_models(
        read_table(spark, data_dir, "holdout_predictions"), *weights
    )
    component_cols = [f"{model}_prediction" for model in models]
    return predictions.pivot_by_model(holdout, models).select(
        "stock_code",
        "forecast_date",
        sum(F.col(name).isNotNull().cast("int") for name in component_cols).alias(
            "models_used"
        ),
        *component_cols,
        blending.weighted_mean(weights).alias("predicted_demand"),
    )


def two_model_blend(
    spark: SparkSession, data_dir: str, *, additive_weight: float = EQUAL_WEIGHT
) -> DataFrame:
    """Blend the stored additive and sequence forecasts where both exist, keeping the additive prediction interval."""
    if not 0 <= additive_weight <= 1:
        raise ValueError(
            f"The additive weight must lie between 0 and 1, not {additive_weight}"
        )
    wide_predictions = predictions.pivot_by_model(
        read_table(spark, data_dir, "holdout_predictions"), BLENDED_MODELS
    )
    return wide_predictions.dropna(
        subset=[f"{model}_prediction" for model in BLENDED_MODELS]
    ).select(
        "stock_code",
        "forecast_date",
        blending.blend(additive_weight).alias("predicted_demand"),
        *(
            clip_negative(bound).alias(bound)
            for bound in ("lower_bound", "upper_bound")
        ),
    )


def blend_weight_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: str = VALIDATION_WINDOW,
    metric: str = "mae",
) -> DataFrame:
    """Find the blend weight for two stored forecasts that minimises each product's validation error.

    Writes every candidate weight and its score to ``blend_search_log``.
    """
    validation = predictions.align_scorable_predictions(
        _read_validation_predictions(spark, data_dir, window), BLENDED_MODELS
    )
    trials = OutputFolder.at(spark, output_dir).write_table(
        "blend_search_log", blending.weight_trials(validation, metric)
    )
    column_renames = {
        f"{prefix}_score": f"{prefix}_{metric.lower()}"
        for prefix in ("best", "equal_blend")
    }
    return blending.select_best_weights(trials).withColumnsRenamed(column_renames)


def tuned_blend_comparison(
    spark: SparkSession, data_dir: str, *, window: str = VALIDATION_WINDOW
) -> DataFrame:
    """Tune per-product blend weights on validation, and compare them with equal weights on validation and holdout."""
    validation = predictions.align_scorable_predictions(
        _read_validation_predictions(spark, data_dir, window), BLENDED_MODELS
    )
    holdout = predictions.align_scorable_predictions(
        read_table(spark, data_dir, "holdout_predictions"), BLENDED_MODELS
    )
    all_predictions = validation.withColumn(
        "period_name", F.lit("validation")
    ).unionByName(holdout.withColumn("period_name", F.lit("holdout")))
    weights = blending.select_best_weights(blending.weight_trials(validation))
    return blending.compare_with_equal_blend(all_predictions, weights, "period_name")
