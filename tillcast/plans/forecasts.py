"""Jobs that train models and forecast demand for all products."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import explode_named_values
from tillcast.models.additive import EFFECTS, AdditiveForecaster
from tillcast.models.autoregressive import PooledAutoregression
from tillcast.models.boosted import BoostedForecaster
from tillcast.models.hybrid import OK, HybridForecaster, fit_statuses, with_settings
from tillcast.models.per_product import ProductForecaster
from tillcast.models.sequence import SequenceForecaster
from tillcast.operators import series
from tillcast.operators.baselines import BASELINE_WINDOW, moving_average
from tillcast.operators.blending import blend, weighted_mean
from tillcast.operators.features import scaled_series
from tillcast.operators.predictions import BOUNDS
from tillcast.operators.splits import split_at
from tillcast.plans.inputs import (
    read_additive_forecaster,
    read_demand,
    read_tuned_settings,
)
from tillcast.session import cached, checkpoint, run_concurrently
from tillcast.settings import (
    EQUAL_MODEL_WEIGHTS,
    HORIZON_DAYS,
    PRODUCTION_MODEL,
    TRAINING_CUTOFF,
    ModelWeights,
    backtest_cutoffs,
)
from tillcast.sources import schemas
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import as_struct, read_table

HYBRID_MODELS = "hybrid_models"
HYBRID_CALENDAR = "hybrid_holidays"
HYBRID_COLUMNS = (
    "stock_code",
    "forecast_date",
    "additive_prediction",
    "sequence_prediction",
    "predicted_demand",
    "lower_bound",
    "upper_bound",
)


def _forecast_each_product(
    demand: DataFrame,
    forecaster: ProductForecaster,
    outputs: OutputFolder,
    cutoff: date,
    horizon: int,
    **settings,
) -> DataFrame:
    """Forecast each series into a column named after the forecaster. Write failures to ``<name>_skipped_products``."""
    packed = series.with_horizon_targets(series.pack_series(demand, cutoff), horizon)
    result = forecaster.attempt_forecast(forecaster.settings(**settings))
    with_results = packed.withColumns(
        {forecaster.name: result["value"], "reason": result["failure"]}
    )
    forecasts = checkpoint(series.drop_history(with_results))
    statuses = fit_statuses(
        forecasts, {forecaster.name: forecaster.min_rows(settings)}, "reason"
    )
    outputs.write_table(
        f"{forecaster.name}_skipped_products", statuses.filter(F.col("status") != OK)
    )
    return forecasts


def additive_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    trend_flexibility: float = AdditiveForecaster.default_settings["trend_flexibility"],
    seasonality_strength: float = AdditiveForecaster.default_settings[
        "seasonality_strength"
    ],
    effects: Sequence[str] = EFFECTS,
) -> DataFrame:
    """Forecast each product from trend, weekly and yearly seasonality and holidays, with an 80% prediction interval.

    Products that cannot be fitted are written to ``additive_skipped_products`` with the reason.
    """
    forecasts = _forecast_each_product(
        read_demand(spark, data_dir),
        read_additive_forecaster(spark, data_dir, effects),
        OutputFolder.at(spark, output_dir),
        cutoff,
        horizon,
        trend_flexibility=trend_flexibility,
        seasonality_strength=seasonality_strength,
    )
    fields = {
        "predicted_demand": "predicted",
        "lower_bound": "lower",
        "upper_bound": "upper",
    }
    return series.explode_targets(
        forecasts, {name: f"additive.{field}" for name, field in fields.items()}
    ).drop("actual_demand")


def sequence_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    lookback: int = SequenceForecaster.default_settings["lookback"],
) -> DataFrame:
    """Forecast recursively with a per-product model that predicts each day from the previous ``lookback`` days.

    Products that cannot be fitted are written to ``sequence_skipped_products`` with the reason.
    """
    demand = read_demand(spark, data_dir)
    outputs = OutputFolder.at(spark, output_dir)
    forecasts = _forecast_each_product(
        demand, SequenceForecaster(), outputs, cutoff, horizon, lookback=lookback
    )
    return series.explode_targets(
        forecasts, {"predicted_demand": "sequence.predicted"}
    ).drop("actual_demand")


def autoregressive_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    lookback: int = 30,
) -> DataFrame:
    """Fit one linear autoregression with ``lookback`` lags across all products, and forecast each recursively."""
    packed = series.filter_history_longer_than(
        series.pack_history(read_demand(spark, data_dir), cutoff, horizon), lookback
    )
    with cached(scaled_series(packed).drop("history")) as scaled:
        model = PooledAutoregression.fit(scaled, lookback)
        forecasts = checkpoint(
            scaled.select(
                "stock_code",
                "targets",
                model.roll_forward(horizon).alias("predictions"),
            )
        )
    array_columns = {
        "step_no": F.sequence(F.lit(1), F.lit(horizon)),
        "predicted_demand": "predictions",
    }
    return series.explode_targets(forecasts, array_columns).drop("actual_demand")


def boosted_recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    trees: int = BoostedForecaster.default_settings["trees"],
    learning_rate: float = BoostedForecaster.default_settings["learning_rate"],
) -> DataFrame:
    """Forecast each product with boosted trees, feeding each day's prediction into the next day's features.

    Products with insufficient history fall back to a moving average, as recorded in the ``method`` column.
    """
    packed = series.pack_history(read_demand(spark, data_dir), cutoff, horizon)
    forecaster = BoostedForecaster()
    settings = forecaster.settings(trees=trees, learning_rate=learning_rate)
    forecasts = packed.withColumn("boosted", forecaster.forecast(settings))
    daily_forecasts = series.explode_targets(
        forecasts, {"predicted_demand": "boosted.predicted"}, keep=["boosted.method"]
    )
    return daily_forecasts.select(
        "stock_code", "forecast_date", "method", "predicted_demand"
    )


def hybrid_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    tuned_dir: str | None = None,
) -> DataFrame:
    """Train and save the production model, an equally weighted blend of two forecasters, and return its forecast.

    Writes ``hybrid_models`` with each product's settings, cutoff and coefficients, the holiday
    calendar used for training, and the ``hybrid_forecast`` generated from the saved models.
    If ``tuned_dir`` points to a tuning run's output, each product uses its tuned settings and blend weight.
    """
    outputs = OutputFolder.at(spark, output_dir)
    calendar = read_table(spark, data_dir, "shop_holidays")
    hybrid = HybridForecaster(AdditiveForecaster.with_calendar(calendar))
    packed = series.pack_history(read_demand(spark, data_dir), cutoff, horizon)
    models = hybrid.fit(packed, cutoff, read_tuned_settings(spark, tuned_dir))
    run_concurrently(
        spark,
        lambda: outputs.write_table(HYBRID_MODELS, models),
        lambda: outputs.write_table(HYBRID_CALENDAR, calendar),
    )
    return outputs.write_table("hybrid_forecast", forecast_from_saved_models(outputs))


def forecast_from_saved_models(outputs: OutputFolder) -> DataFrame:
    """Load the saved hybrid models and generate their forecast without reading demand history."""
    calendar = outputs.read_table(HYBRID_CALENDAR, schemas.SHOP_HOLIDAYS)
    models = outputs.spark.read.parquet(outputs.location(HYBRID_MODELS))
    return (
        HybridForecaster(AdditiveForecaster.with_calendar(calendar))
        .predict(models)
        .select(*HYBRID_COLUMNS)
    )


def _forecast_models_wide(
    packed: DataFrame, data_dir: str, models: Collection[str], tuned_dir: str | None
) -> DataFrame:
    """Return one row per product-day with a ``<model>_prediction`` per model and the additive prediction interval.

    Values are null where a model could not be fitted. The interval is also null if the additive model is not requested.
    """
    packed = with_settings(packed, read_tuned_settings(packed.sparkSession, tuned_dir))
    forecasts = {
        "sequence": SequenceForecaster().forecast(
            F.struct(*SequenceForecaster.default_settings)
        ),
        "boosted": BoostedForecaster().forecast(),
        "baseline": F.struct(moving_average(BASELINE_WINDOW).alias("predicted")),
    }
    bounds = dict.fromkeys(BOUNDS, F.array().cast("array<double>"))
    if "additive" in models:
        additive = read_additive_forecaster(packed.sparkSession, data_dir)
        forecasts["additive"] = additive.forecast(F.struct(*additive.default_settings))
        bounds = dict(zip(BOUNDS, ("additive.lower", "additive.upper")))
    array_columns = {
        **{f"{model}_prediction": f"{model}.predicted" for model in models},
        **bounds,
    }
    # Coalesce to an empty array, since a null array would also drop the other models' rows on explode.
    return series.explode_targets(
        packed.withColumns({model: forecasts[model] for model in models}),
        {name: F.coalesce(array, F.array()) for name, array in array_columns.items()},
        keep=["additive_weight"],
    )


def mixed_ensemble_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    weights: ModelWeights = EQUAL_MODEL_WEIGHTS,
    tuned_dir: str | None = None,
) -> DataFrame:
    """Train up to four forecasters per product and return the weighted mean of their predictions.

    Zero-weight models are not trained. If a product has insufficient history for a model, the remaining weights
    are renormalised. The prediction interval comes from the additive model and is null without it. If
    ``tuned_dir`` points to a tuning run's output, the additive and sequence models use the tuned settings.
    """
    model_weights = weights.by_model()
    packed = series.pack_history(read_demand(spark, data_dir), cutoff, horizon)
    daily_forecasts = _forecast_models_wide(packed, data_dir, model_weights, tuned_dir)
    ensemble = daily_forecasts.withColumn(
        "predicted_demand", weighted_mean(model_weights)
    )
    return ensemble.drop("actual_demand", "additive_weight").dropna(
        subset=["predicted_demand"]
    )


def all_model_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    tuned_dir: str | None = None,
) -> DataFrame:
    """Forecast each product with every model, producing the input for planning, inventory and evaluation jobs.

    The result has the columns of ``holdout_predictions``. The ``production`` model is the hybrid, and
    actual demand is populated where available. See :func:`hybrid_forecast` for ``tuned_dir``.
    """
    models = list(EQUAL_MODEL_WEIGHTS.by_model())
    packed = series.with_horizon_targets(
        series.pack_series(read_demand(spark, data_dir), cutoff), horizon
    )
    predictions = {model: F.col(f"{model}_prediction") for model in models}
    predictions[PRODUCTION_MODEL] = blend(F.col("additive_weight"))
    daily_forecasts = _forecast_models_wide(packed, data_dir, models, tuned_dir)
    return (
        daily_forecasts.select(
            "*", explode_named_values("model_name", "predicted_demand", predictions)
        )
        .dropna(subset=["predicted_demand"])
        .withColumns(
            {
                bound: F.when(F.col("model_name") == "additive", F.col(bound))
                for bound in BOUNDS
            }
        )
        .select(*as_struct(schemas.HOLDOUT_PREDICTIONS).names)
    )


def learned_rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Backtest the additive and sequence forecasters against actuals over three windows, refitting before each.

    The result is the input for monitoring. Each window is a partition of ``learned_backtest``;
    completed partitions are reused on restart.
    """
    outputs = OutputFolder.at(spark, output_dir)
    outputs.pin_settings(
        "learned_backtest_settings", {"cutoff": cutoff, "horizon": horizon}
    )
    hybrid = HybridForecaster(read_additive_forecaster(spark, data_dir))
    min_rows = hybrid.min_rows()
    history, _ = split_at(read_demand(spark, data_dir), cutoff)

    with cached(series.pack_series(history, cutoff)) as packed:

        def backtest_window(window: str, window_cutoff: date) -> DataFrame:
            window_series = series.build_backtest_series(
                packed, {window: window_cutoff}, horizon
            )
            forecasts = hybrid.component_forecasts(
                window_series.filter(F.size("history") >= max(min_rows.values()))
            )
            return series.explode_model_forecasts(forecasts, list(min_rows))

        steps = (
            partial(
                outputs.step,
                f"learned_backtest/window_name={window}",
                partial(backtest_window, window, window_cutoff),
            )
            for window, window_cutoff in backtest_cutoffs(cutoff, horizon).items()
        )
        run_concurrently(spark, *steps)
    schema = as_struct(schemas.BACKTEST_PREDICTIONS)
    return outputs.read_table("learned_backtest", schema).select(*schema.names)
