"""Jobs that train several models on the eligible products and benchmark them and their ensembles on the holdout."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.accuracy import mae
from tillcast.functions.columns import as_array_subquery, explode_named_values
from tillcast.models.additive import AdditiveForecaster
from tillcast.models.boosted import BoostedForecaster
from tillcast.models.hybrid import OK, HybridForecaster, fit_statuses
from tillcast.operators import baselines, blending, inventory, scoring, series
from tillcast.operators.blending import BLENDED_MODELS, ENSEMBLE_MODELS
from tillcast.plans.inputs import read_additive_forecaster, read_demand
from tillcast.plans.inventory import build_inventory_plan, publish_plan
from tillcast.session import cached, checkpoint, run_concurrently
from tillcast.settings import (
    ALL_ELIGIBLE_PRODUCTS,
    HORIZON_DAYS,
    DEFAULT_STOCK_POLICY,
    TRAINING_CUTOFF,
    VALIDATION_DAYS,
    ProductScope,
    StockPolicy,
)
from tillcast.sources.outputs import OutputFolder

# A product needs more than this many training rows, excluding validation, to get its own blend weight.
BLEND_TRAINING_ROWS = 40

# A product needs more than this many training rows, excluding validation, for the three-model ensemble.
ENSEMBLE_TRAINING_ROWS = 30

# Validation errors are compared to this many decimal places to ignore floating-point noise.
EXACT_DECIMALS = 9


def _learned_forecasts(additive: AdditiveForecaster) -> dict[str, Column]:
    return {
        model.name: model.forecast()["predicted"]
        for model in (additive, BoostedForecaster())
    }


def _unpivot_models(
    wide_predictions: DataFrame, model_cols: Mapping[str, str], *keep: str
) -> DataFrame:
    """Unpivot per-model prediction columns into one row per product, date and model."""
    unpivot_expr = explode_named_values(
        "model_name",
        "predicted_demand",
        {model: F.col(column) for model, column in model_cols.items()},
    )
    return wide_predictions.select(
        "stock_code", "forecast_date", "actual_demand", *keep, unpivot_expr
    )


def model_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    scope: ProductScope = ALL_ELIGIBLE_PRODUCTS,
) -> DataFrame:
    """Compare the additive and boosted models with the baselines on the holdout.

    Writes ``benchmark_predictions``, a ``benchmark_status`` per product and model, the
    ``model_comparison`` as CSV, and a ``best_model_summary`` with the improvement over the naive forecast.
    """
    outputs = OutputFolder.at(spark, output_dir)
    additive = read_additive_forecaster(spark, data_dir)
    models = {**baselines.flat_baselines(), **_learned_forecasts(additive)}
    min_rows = {
        **dict.fromkeys(models, 1),
        additive.name: additive.min_rows(additive.default_settings),
    }
    eligible = series.pack_eligible(read_demand(spark, data_dir), cutoff, scope)
    forecasts = checkpoint(
        series.drop_history(
            series.with_horizon_targets(eligible, horizon).withColumns(models)
        )
    )
    predictions = series.explode_model_forecasts(forecasts, list(min_rows))
    leaderboard_df = checkpoint(scoring.leaderboard(predictions))
    run_concurrently(
        spark,
        lambda: outputs.write_table("benchmark_predictions", predictions),
        lambda: outputs.write_table(
            "benchmark_status", fit_statuses(forecasts, min_rows)
        ),
        lambda: outputs.write_csv(
            "model_comparison", scoring.sort_by_mae(leaderboard_df)
        ),
        lambda: outputs.write_json(
            "best_model_summary",
            scoring.best_model_summary(leaderboard_df, baseline="naive"),
        ),
    )
    return leaderboard_df


def ensemble_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    validation_rows: int = VALIDATION_DAYS,
    scope: ProductScope = ALL_ELIGIBLE_PRODUCTS,
) -> DataFrame:
    """Tune each product's two-model blend weight on its validation set, refit, and score on the holdout.

    Writes ``blend_predictions``, ``blend_weights``, the ``blend_leaderboard`` as CSV, a
    ``blend_summary``, and ``blend_skipped_products`` for products that could not be fitted.
    """
    outputs = OutputFolder.at(spark, output_dir)
    hybrid = HybridForecaster(read_additive_forecaster(spark, data_dir))
    component_cols = {f"{model}_prediction": model for model in BLENDED_MODELS}
    with cached(
        series.pack_eligible(read_demand(spark, data_dir), cutoff, scope)
    ) as packed:
        validation_series = series.split_validation_targets(
            series.filter_history_longer_than(
                packed, BLEND_TRAINING_ROWS + validation_rows
            ),
            validation_rows,
        )
        trials = blending.weight_trials(
            series.explode_targets(
                hybrid.component_forecasts(validation_series), component_cols
            )
        )
        best_weights = blending.select_best_weights(trials, EXACT_DECIMALS)
        holdout = series.drop_history(
            hybrid.component_forecasts(series.limit_to_horizon(packed, horizon))
        )
        weights, forecasts = run_concurrently(
            spark, lambda: checkpoint(best_weights), lambda: checkpoint(holdout)
        )

    wide_predictions = series.explode_targets(
        blending.with_weights(forecasts, weights),
        component_cols,
        keep=["additive_weight"],
    )
    predictions = _unpivot_models(
        wide_predictions.withColumn(
            "ensemble_prediction", blending.blend(F.col("additive_weight"))
        ),
        {model: f"{model}_prediction" for model in (*BLENDED_MODELS, "ensemble")},
        "additive_weight",
    )
    scores = checkpoint(
        scoring.score_products(predictions, ["model_name", "additive_weight"])
    )
    applied_weights = scores.filter(F.col("model_name") == "ensemble").select(
        "stock_code", "additive_weight"
    )
    leaderboard_df = scoring.mean_scores(scores)
    summary = scoring.best_model_summary(
        leaderboard_df, baseline="additive"
    ).withColumn(
        "mean_additive_weight", applied_weights.agg(F.avg("additive_weight")).scalar()
    )
    skipped = fit_statuses(forecasts, hybrid.min_rows()).filter(F.col("status") != OK)
    run_concurrently(
        spark,
        lambda: outputs.write_table("blend_predictions", predictions),
        lambda: outputs.write_table("blend_weights", applied_weights),
        lambda: outputs.write_table("blend_skipped_products", skipped),
        lambda: outputs.write_csv(
            "blend_leaderboard", scoring.sort_by_mae(leaderboard_df)
        ),
        lambda: outputs.write_json("blend_summary", summary),
    )
    return scores


def _ensemble_components(packed: DataFrame, additive: AdditiveForecaster) -> DataFrame:
    """Add a forecast column for each model in :data:`ENSEMBLE_MODELS`, drop the history, and checkpoint."""
    models = {
        **_learned_forecasts(additive),
        "baseline": baselines.moving_average(baselines.BASELINE_WINDOW),
    }
    return checkpoint(series.drop_history(packed.withColumns(models)))


def three_model_ensemble_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    validation_rows: int = VALIDATION_DAYS,
    scope: ProductScope = ALL_ELIGIBLE_PRODUCTS,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
) -> DataFrame:
    """Weight the additive, boosted and moving-average forecasts by inverse validation error, and plan inventory.

    Writes ``ensemble_weights``, ``ensemble_predictions``, the holdout ``ensemble_comparison``, the
    inventory recommendations and stockout risk derived from the forecast, and an ``ensemble_summary``.
    """
    outputs = OutputFolder.at(spark, output_dir)
    additive = read_additive_forecaster(spark, data_dir)
    eligible = series.pack_eligible(read_demand(spark, data_dir), cutoff, scope)
    with cached(
        series.filter_history_longer_than(
            eligible, ENSEMBLE_TRAINING_ROWS + validation_rows
        )
    ) as packed:
        validation_series = series.split_validation_targets(packed, validation_rows)
        holdout_series = series.with_horizon_targets(packed, horizon)
        validation_forecasts, holdout_forecasts = run_concurrently(
            spark,
            lambda: _ensemble_components(validation_series, additive),
            lambda: _ensemble_components(holdout_series, additive),
        )

    val_mae = mae(F.col("actual_demand"), F.col("predicted_demand")).alias("val_mae")
    validation_errors = (
        series.explode_model_forecasts(validation_forecasts, ENSEMBLE_MODELS)
        .groupBy("model_name")
        .agg(val_mae)
    )
    weights_df = checkpoint(blending.inverse_error_weights(validation_errors))
    weights = blending.collect_model_weights(weights_df, ENSEMBLE_MODELS)
    wide_predictions = series.explode_targets(
        holdout_forecasts, {f"{model}_prediction": model for model in ENSEMBLE_MODELS}
    ).withColumns(
        {
            **{
                f"{model}_weight": F.lit(weights.get(model, 0.0))
                for model in ENSEMBLE_MODELS
            },
            "predicted_demand": blending.weighted_mean(weights),
        }
    )
    predictions = outputs.write_table("ensemble_predictions", wide_predictions)

    model_cols = {
        **{model: f"{model}_prediction" for model in ENSEMBLE_MODELS},
        "ensemble": "predicted_demand",
    }
    leaderboard_df, inventory_plan = run_concurrently(
        spark,
        lambda: checkpoint(
            scoring.leaderboard(_unpivot_models(predictions, model_cols))
        ),
        lambda: checkpoint(
            build_inventory_plan(
                inventory.forecast_profile(predictions), data_dir, cutoff, policy
            )
        ),
    )
    summary = scoring.best_model_summary(leaderboard_df, baseline="baseline").select(
        F.lit(cutoff).alias("cutoff"),
        "*",
        as_array_subquery(weights_df).alias("weights"),
        as_array_subquery(inventory.risk_summary(inventory_plan)).alias("stock"),
    )
    run_concurrently(
        spark,
        lambda: outputs.write_csv("ensemble_weights", weights_df),
        lambda: outputs.write_csv(
            "ensemble_comparison", scoring.sort_by_mae(leaderboard_df)
        ),
        lambda: outputs.write_json("ensemble_summary", summary),
        lambda: publish_plan(outputs, inventory_plan, policy),
    )
    return predictions.drop("actual_demand")
