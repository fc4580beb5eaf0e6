"""Hyperparameter tuning of each eligible product's forecasters, without using the holdout for model selection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import (
    as_array_subquery,
    literal_struct,
    explode_named_values,
)
from tillcast.models import tuning
from tillcast.models.hybrid import DEFAULT_SETTINGS, SHORT_HISTORY, HybridForecaster
from tillcast.models.per_product import ProductForecaster
from tillcast.models.sequence import SequenceForecaster
from tillcast.operators import blending, scoring, series
from tillcast.operators.baselines import BASELINE_WINDOW, moving_average
from tillcast.plans import records
from tillcast.plans.inputs import (
    BEST_PARAMETERS_TABLE,
    read_additive_forecaster,
    read_demand,
)
from tillcast.session import cached, checkpoint, run_concurrently
from tillcast.settings import (
    ALL_ELIGIBLE_PRODUCTS,
    HORIZON_DAYS,
    TRAINING_CUTOFF,
    DEFAULT_TUNING_SEARCH,
    VALIDATION_DAYS,
    ProductScope,
    TuningSearch,
)
from tillcast.sources.outputs import OutputFolder, new_run_id
from tillcast.sources.run_log import append_runs

EXPERIMENT = "forecaster-tuning"
VARIANTS = ("default", "tuned")
PERIODS = ("validation", "holdout")
COMPARISON_SCHEMA = "period_name string, model_name string, products bigint, mae double, rmse double, mape double, smape double"


def _run_trials(
    forecaster: ProductForecaster,
    validation_series: DataFrame,
    search: TuningSearch,
    outputs: OutputFolder,
) -> DataFrame:
    """Run and return one forecaster's trials, writing failures and their reasons to ``<name>_failed_fits``."""
    trials = checkpoint(tuning.run_trials(validation_series, [forecaster], search))
    outputs.write_table(
        f"{forecaster.name}_failed_fits", tuning.failed_fits(trials, [forecaster])
    )
    return tuning.trial_table(trials, forecaster, search.metric)


def tune_additive_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    validation_rows: int = VALIDATION_DAYS,
    scope: ProductScope = ALL_ELIGIBLE_PRODUCTS,
    search: TuningSearch = DEFAULT_TUNING_SEARCH,
) -> DataFrame:
    """Grid search the additive forecaster's trend and seasonality settings, and write ``additive_trials``."""
    outputs = OutputFolder.at(spark, output_dir)
    product_series = series.pack_eligible(read_demand(spark, data_dir), cutoff, scope)
    validation_series = tuning.build_validation_series(
        product_series, cutoff, validation_rows, search
    )
    trials = _run_trials(
        read_additive_forecaster(spark, data_dir), validation_series, search, outputs
    )
    return outputs.write_table("additive_trials", trials.drop("train_rows"))


def tune_sequence_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    validation_rows: int = VALIDATION_DAYS,
    scope: ProductScope = ALL_ELIGIBLE_PRODUCTS,
    search: TuningSearch = DEFAULT_TUNING_SEARCH,
) -> DataFrame:
    """Grid search the sequence forecaster's lookback, and write ``sequence_trials``."""
    outputs = OutputFolder.at(spark, output_dir)
    product_series = series.pack_eligible(read_demand(spark, data_dir), cutoff, scope)
    validation_series = tuning.build_validation_series(
        product_series, cutoff, validation_rows, search
    )
    trials = _run_trials(SequenceForecaster(), validation_series, search, outputs)
    train_windows = (F.col("train_rows") - F.col("lookback")).alias("train_windows")
    results = trials.select(
        "stock_code", "lookback", train_windows, f"val_{search.metric}", "is_best"
    )
    return outputs.write_table("sequence_trials", results)


def _compare_variants(
    forecasts: DataFrame, period: str, *extra_models: str
) -> DataFrame:
    """Compute mean errors for the ``<variant>_<model>`` arrays, each variant's blend, and any ``extra_models``."""
    forecast_columns = [
        *extra_models,
        *(
            f"{variant}_{model}"
            for variant in VARIANTS
            for model in blending.BLENDED_MODELS
        ),
    ]
    daily_forecasts = series.explode_targets(
        forecasts,
        dict(zip(forecast_columns, forecast_columns)),
        keep=["additive_weight"],
    )
    models = {name: F.col(name) for name in forecast_columns}
    for variant, weight in zip(
        VARIANTS, (blending.EQUAL_WEIGHT, F.col("additive_weight"))
    ):
        models[f"{variant}_ensemble"] = blending.blend(
            weight, f"{variant}_additive", f"{variant}_sequence"
        )
    predictions = daily_forecasts.select(
        "stock_code",
        "actual_demand",
        explode_named_values("model_name", "predicted_demand", models),
    )
    return scoring.leaderboard(predictions).select(
        F.lit(period).alias("period_name"), "*"
    )


def _compare_on_validation(
    hybrid: HybridForecaster, trials: DataFrame, best_params: DataFrame
) -> DataFrame:
    """Compare default and tuned models on validation data. The trials include the defaults, so no refit is needed."""
    forecasts = {}
    for component in hybrid.components:
        forecasts[f"default_{component.name}"] = tuning.default_trial(component)[
            "predicted"
        ]
        forecasts[f"tuned_{component.name}"] = tuning.best_trial(component)["predicted"]
    return _compare_variants(
        trials.withColumns(forecasts).join(best_params, "stock_code"), "validation"
    )


def _forecast_variants(
    hybrid: HybridForecaster, product_series: DataFrame, best_params: DataFrame
) -> DataFrame:
    """Return the tuned products' series with each component's default and tuned forecasts."""
    forecasts = {}
    for component in hybrid.components:
        forecasts[f"default_{component.name}"] = component.forecast()["predicted"]
        forecasts[f"tuned_{component.name}"] = component.forecast(
            F.struct(*component.default_settings)
        )["predicted"]
    return product_series.join(best_params, "stock_code").withColumns(forecasts)


def _build_comparison_reports(
    comparison: DataFrame, run_id: str, cutoff: date, horizon: int
) -> DataFrame:
    """Build one run log report per compared model."""
    metrics = scoring.LEADERBOARD_METRICS
    pivoted = comparison.groupBy("model_name").pivot(
        "period_name", ["validation", "holdout"]
    )
    results = pivoted.agg(*(F.first(name).alias(name) for name in metrics))
    return records.build_run_reports(
        results.withColumn("run_id", F.concat_ws("/", F.lit(run_id), "model_name")),
        EXPERIMENT,
        cutoff,
        horizon,
        hyperparameters={"tuned_per_product": F.col("model_name").startswith("tuned")},
        val_metrics={name: F.col(f"validation_{name}") for name in metrics},
        holdout_metrics={name: F.col(f"holdout_{name}") for name in metrics},
    )


def _tune_hyperparameters(
    hybrid: HybridForecaster,
    product_series: DataFrame,
    outputs: OutputFolder,
    cutoff: date,
    validation_rows: int,
    search: TuningSearch,
) -> tuple[DataFrame, DataFrame]:
    """Return all trials and the saved ``best_parameters``. Products that cannot be tuned are listed in ``failed_fits``."""
    validation_series = tuning.build_validation_series(
        product_series, cutoff, validation_rows, search
    )
    trials = checkpoint(tuning.run_trials(validation_series, hybrid.components, search))
    short_series = product_series.filter(
        F.size("history") < tuning.min_history_rows(validation_rows, search)
    )
    failures = tuning.failed_fits(trials, hybrid.components).unionByName(
        short_series.select("stock_code", F.lit(SHORT_HISTORY).alias("reason")),
        allowMissingColumns=True,
    )
    weight_search, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.write_table(
            "weight_search",
            tuning.blend_trials(trials, hybrid.components, search.metric),
        ),
        lambda: outputs.write_table("failed_fits", failures),
    )
    metric_columns = [
        f"{model}_{search.metric}" for model in (*blending.BLENDED_MODELS, "ensemble")
    ]
    best_params = (
        tuning.best_settings(trials, hybrid.components, search.metric)
        .join(
            blending.select_best_weights(weight_search).withColumnRenamed(
                "best_score", metric_columns[-1]
            ),
            "stock_code",
        )
        .select("stock_code", *DEFAULT_SETTINGS, *metric_columns)
    )
    outputs.write_json(BEST_PARAMETERS_TABLE, best_params)
    return trials, outputs.read_json(BEST_PARAMETERS_TABLE, best_params.schema)


def tune_forecasters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    validation_rows: int = VALIDATION_DAYS,
    scope: ProductScope = ALL_ELIGIBLE_PRODUCTS,
    search: TuningSearch = DEFAULT_TUNING_SEARCH,
) -> DataFrame:
    """Tune both forecasters and then their blend weight for every eligible product.

    Writes all trials and failed fits, the weight search, the best parameters as JSON, a comparison of default
    and tuned models and a manifest to the run folder, and appends each compared model to the run log. The
    holdout is scored only after tuning and is never used for model selection.
    """
    run_id = run_id or new_run_id()
    root = OutputFolder.at(spark, output_dir)
    outputs = root.for_run(run_id)
    hybrid = HybridForecaster(read_additive_forecaster(spark, data_dir))
    search_components = (
        component.searching(search.grid()) for component in hybrid.components
    )
    search_space = {
        name: list(values)
        for component in search_components
        for name, values in component.search_space.items()
    }

    with cached(
        series.pack_eligible(read_demand(spark, data_dir), cutoff, scope)
    ) as product_series:
        trials, best_params = _tune_hyperparameters(
            hybrid, product_series, outputs, cutoff, validation_rows, search
        )
        holdout_metrics = _compare_variants(
            _forecast_variants(
                hybrid, series.limit_to_horizon(product_series, horizon), best_params
            ),
            "holdout",
        )
        comparison = checkpoint(
            _compare_on_validation(hybrid, trials, best_params).unionByName(
                holdout_metrics
            )
        )

    validation_metrics = comparison.filter(F.col("period_name") == "validation")
    manifest = records.model_manifest(
        spark,
        run_id,
        cutoff,
        horizon,
        validation_rows,
        selected_model=validation_metrics.agg(
            F.min_by("model_name", F.struct(search.metric, "model_name"))
        ).scalar(),
        tuning_metric=F.lit(search.metric),
        search_space=literal_struct(search_space),
        parameters_at=F.lit(outputs.location("best_parameters")),
        mean_additive_weight=best_params.agg(F.avg("additive_weight")).scalar(),
        metrics=as_array_subquery(comparison),
    )
    run_concurrently(
        spark,
        lambda: outputs.write_table(
            "additive_trials",
            tuning.trial_table(trials, hybrid.additive, search.metric),
        ),
        lambda: outputs.write_table(
            "sequence_trials",
            tuning.trial_table(trials, hybrid.sequence, search.metric),
        ),
        lambda: outputs.write_csv(
            "model_comparison",
            comparison.orderBy(F.desc("period_name"), "mae", "model_name"),
        ),
        lambda: outputs.write_json("model_manifest", manifest),
        lambda: append_runs(
            root, _build_comparison_reports(comparison, run_id, cutoff, horizon)
        ),
    )
    return best_params


def tuned_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    validation_rows: int = VALIDATION_DAYS,
    scope: ProductScope = ALL_ELIGIBLE_PRODUCTS,
    search: TuningSearch = DEFAULT_TUNING_SEARCH,
) -> DataFrame:
    """Compare default and tuned models with a moving average baseline on the validation and holdout periods.

    The tuned models are fitted from the saved ``best_parameters``. Writes ``validation_comparison`` and
    ``holdout_comparison`` as CSV, sorted by ascending MAE.
    """
    outputs = OutputFolder.at(spark, output_dir)
    hybrid = HybridForecaster(read_additive_forecaster(spark, data_dir))
    baseline = f"ma_{BASELINE_WINDOW}"
    models = {"additive": "additive", "sequence": "sequence", "ensemble": "hybrid"}
    labels = {
        f"{variant}_{model}": f"{label}_{variant}"
        for variant in VARIANTS
        for model, label in models.items()
    }

    with cached(
        series.pack_eligible(read_demand(spark, data_dir), cutoff, scope)
    ) as product_series:
        _, best_params = _tune_hyperparameters(
            hybrid, product_series, outputs, cutoff, validation_rows, search
        )

        def write_comparison(period: str, evaluation_series: DataFrame) -> None:
            forecasts = _forecast_variants(
                hybrid, evaluation_series, best_params
            ).withColumn(baseline, moving_average(BASELINE_WINDOW))
            leaderboard = checkpoint(
                _compare_variants(forecasts, period, baseline)
            ).replace(labels, subset="model_name")
            outputs.write_csv(f"{period}_comparison", scoring.sort_by_mae(leaderboard))

        run_concurrently(
            spark,
            lambda: write_comparison(
                "validation",
                series.split_validation_targets(product_series, validation_rows),
            ),
            lambda: write_comparison(
                "holdout", series.limit_to_horizon(product_series, horizon)
            ),
        )
    return read_model_comparison(spark, outputs.path)


def read_model_comparison(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the comparisons written by :func:`tuned_model_comparison`. A missing comparison contributes no rows."""
    outputs = OutputFolder(spark, output_dir)
    validation, holdout = (
        outputs.read_csv(f"{period}_comparison", COMPARISON_SCHEMA)
        for period in PERIODS
    )
    return validation.unionByName(holdout)
