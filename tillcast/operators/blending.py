"""Forecast ensembling, using inverse-error weights across models or a blend weight tuned per product."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.accuracy import get_metric
from tillcast.functions.columns import explode_named_values
from tillcast.functions.numeric import EPSILON, clip_negative, null_to_zero
from tillcast.operators.scoring import mean_scores, score_products

ENSEMBLE_MODELS = ("additive", "boosted", "baseline")
BLENDED_MODELS = ("additive", "sequence")
EQUAL_WEIGHT = 0.5

# The grid search covers weights from 0 to 1 in WEIGHT_STEPS steps; scores equal to SCORE_DECIMALS places are ties.
WEIGHT_STEPS = 20
SCORE_DECIMALS = 4


def inverse_error_weights(
    errors: DataFrame, error_col: str = "val_mae", power: float = 1.0
) -> DataFrame:
    """Add an inverse-error ``weight`` that sums to 1. The unpartitioned window holds only one row per model."""
    inverse_error = F.pow(1 / F.greatest(error_col, F.lit(EPSILON)), power)
    return errors.withColumn(
        "weight", inverse_error / F.sum(inverse_error).over(Window.partitionBy())
    )


def collect_model_weights(
    weights: DataFrame, models: Sequence[str]
) -> dict[str, float]:
    """Collect the ``weight`` of each named model from a table with one row per model, skipping missing models."""
    weight_by_model = dict(
        weights.filter(F.col("model_name").isin(*models))
        .select("model_name", "weight")
        .collect()
    )
    return {
        model: weight_by_model[model] for model in models if model in weight_by_model
    }


def weighted_mean(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the ``<model>_prediction`` columns, clipped at zero.

    Weights are renormalised over the non-null predictions, so a missing one does not bias the
    forecast downwards.
    """
    if any(weight < 0 for weight in weights.values()) or (
        weights and not any(weights.values())
    ):
        raise ValueError(
            f"Weights cannot be negative, and one must be positive: {dict(weights)}"
        )
    predictions = [
        (F.col(f"{model}_prediction"), weight) for model, weight in weights.items()
    ]
    weighted_sum = reduce(
        add, (null_to_zero(value * weight) for value, weight in predictions), F.lit(0.0)
    )
    total_weight = reduce(
        add,
        (value.isNotNull().cast("int") * weight for value, weight in predictions),
        F.lit(0.0),
    )
    return clip_negative(F.try_divide(weighted_sum, total_weight))


def blend(
    additive_weight: Column | float,
    additive_col: str = "additive_prediction",
    sequence_col: str = "sequence_prediction",
) -> Column:
    """Return the weighted mean of the additive and sequence predictions, clipped at zero."""
    return clip_negative(
        additive_weight * F.col(additive_col)
        + (1 - additive_weight) * F.col(sequence_col)
    )


def weight_trials(
    predictions: DataFrame, metric: str = "mae", steps: int = WEIGHT_STEPS
) -> DataFrame:
    """Compute the ``score`` of every candidate ``additive_weight`` for each product.

    All weights are scored in a single aggregation, which avoids exploding the daily rows by weight.
    """
    metric_func = get_metric(metric)
    trials = (
        F.struct(
            F.lit(weight).alias("additive_weight"),
            metric_func(F.col("actual_demand"), blend(weight)).alias("score"),
        )
        for weight in (step / steps for step in range(steps + 1))
    )
    products = predictions.groupBy("stock_code").agg(
        F.count("*").alias("scored_days"), F.array(*trials).alias("trials")
    )
    return products.select("stock_code", "scored_days", F.inline("trials"))


def select_best_weights(trials: DataFrame, decimals: int = SCORE_DECIMALS) -> DataFrame:
    """Return each product's best trial and its equal-weight blend score. Ties go to the smallest weight."""
    best_trial = F.min(F.struct(F.round("score", decimals), "additive_weight", "score"))
    return trials.groupBy("stock_code", "scored_days").agg(
        best_trial["additive_weight"].alias("additive_weight"),
        best_trial["score"].alias("best_score"),
        F.max(F.when(F.col("additive_weight") == EQUAL_WEIGHT, F.col("score"))).alias(
            "equal_blend_score"
        ),
    )


def with_weights(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each product's ``additive_weight``, defaulting to :data:`EQUAL_WEIGHT` if it has none."""
    joined_df = predictions.join(
        weights.select("stock_code", "additive_weight"), "stock_code", "left"
    )
    return joined_df.withColumn(
        "additive_weight", F.coalesce("additive_weight", F.lit(EQUAL_WEIGHT))
    )


def compare_with_equal_blend(
    predictions: DataFrame, weights: DataFrame, group_key: str
) -> DataFrame:
    """Compute the mean errors of the ``default`` and ``tuned`` blend variants, grouped by ``group_key``."""
    variants = {"default": F.lit(EQUAL_WEIGHT), "tuned": F.col("additive_weight")}
    blended_df = (
        with_weights(predictions, weights)
        .select("*", explode_named_values("variant", "mean_weight", variants))
        .withColumn("predicted_demand", blend(F.col("mean_weight")))
    )
    scores = score_products(
        blended_df, [group_key, "variant", "mean_weight"], ["mae", "rmse"]
    )
    return mean_scores(scores, [group_key, "variant"], ["mean_weight", "mae", "rmse"])
