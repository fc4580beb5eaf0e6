"""Per-product tuning of forecaster settings and blend weights, validated on the last rows of history.

The search spaces are small enough for an exhaustive grid search, which is deterministic and always
finds the best candidate.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import explode_named_values
from tillcast.functions.numeric import EPSILON, array_sum
from tillcast.models.per_product import ProductForecaster
from tillcast.models.sequence import SequenceForecaster
from tillcast.operators import blending, series
from tillcast.settings import DEFAULT_TUNING_SEARCH, TuningSearch


def min_history_rows(
    validation_rows: int, search: TuningSearch = DEFAULT_TUNING_SEARCH
) -> int:
    """Return the minimum history length that gives every trial a training example before the validation rows."""
    return (
        max(SequenceForecaster().searching(search.grid()).search_space["lookback"])
        + 1
        + validation_rows
    )


def build_validation_series(
    packed_df: DataFrame,
    cutoff: date,
    validation_rows: int,
    search: TuningSearch = DEFAULT_TUNING_SEARCH,
) -> DataFrame:
    """Return the series long enough for every trial, with their last history rows as validation targets.

    The query fails if a history extends beyond ``cutoff``, so holdout demand cannot leak into a trial.
    """
    eligible_df = series.assert_no_holdout_leakage(packed_df, cutoff).filter(
        F.size("history") >= min_history_rows(validation_rows, search)
    )
    return series.split_validation_targets(eligible_df, validation_rows)


def _error_metric(metric: str, predicted: Column) -> Column:
    """Compute an error metric for an array of predictions against the targets."""
    error_funcs = {
        "mae": lambda pred, actual: F.abs(pred - actual),
        "rmse": lambda pred, actual: (pred - actual) * (pred - actual),
        "smape": lambda pred, actual: 200
        * F.abs(pred - actual)
        / (F.abs(pred) + F.abs(actual) + EPSILON),
    }
    mean_error = array_sum(
        F.zip_with(predicted, "targets.demand", error_funcs[metric])
    ) / F.size("targets")
    return F.sqrt(mean_error) if metric == "rmse" else mean_error


def run_trials(
    validation_df: DataFrame,
    forecasters: Sequence[ProductForecaster],
    search: TuningSearch = DEFAULT_TUNING_SEARCH,
) -> DataFrame:
    """Return one row per product with ``train_rows``, ``targets`` and a trial array named after each forecaster.

    A trial holds its ``error``, settings and ``predicted`` values. Trials are sorted by ascending
    error, with ties broken by the smallest settings. If a forecaster fails, its trials are null and
    ``<name>_failure`` holds the reason.
    """

    def rank_trials(forecaster: ProductForecaster) -> Column:
        def score_trial(trial: Column) -> Column:
            fields = (
                trial[name].alias(name)
                for name in (*forecaster.search_space, "predicted")
            )
            return F.struct(
                _error_metric(search.metric, trial["predicted"]).alias("error"), *fields
            )

        return F.sort_array(F.transform(forecaster.name, score_trial))

    result_cols = {"train_rows": F.size("history").cast("bigint")}
    for model in forecasters:
        result_cols[model.name], result_cols[f"{model.name}_failure"] = model.searching(
            search.grid()
        ).try_settings()
    trials = validation_df.withColumns(result_cols).select(
        "stock_code", "targets", *result_cols
    )
    return trials.withColumns({model.name: rank_trials(model) for model in forecasters})


def failed_fits(
    trials: DataFrame, forecasters: Sequence[ProductForecaster]
) -> DataFrame:
    """Return the failure ``reason`` for each product and forecaster whose trials failed."""
    reasons = explode_named_values(
        "model_name",
        "reason",
        {model.name: F.col(f"{model.name}_failure") for model in forecasters},
    )
    return trials.select("stock_code", reasons).dropna(subset=["reason"])


def trial_table(
    trials: DataFrame, forecaster: ProductForecaster, metric: str = "mae"
) -> DataFrame:
    """Explode a forecaster's trials to one row per product and trial, with ``val_<metric>`` and an ``is_best`` flag."""
    # Plain posexplode would make Spark filter out empty arrays first, evaluating every trial twice.
    exploded_df = trials.select(
        "*", F.posexplode_outer(forecaster.name).alias("rank", "trial")
    ).dropna(subset=["rank"])
    fields = (F.col("trial")[name].alias(name) for name in forecaster.search_space)
    error = F.col("trial.error").alias(f"val_{metric}")
    return exploded_df.select(
        "stock_code",
        "train_rows",
        *fields,
        error,
        (F.col("rank") == 0).alias("is_best"),
    )


def best_trial(forecaster: ProductForecaster) -> Column:
    return F.get(forecaster.name, 0)


def default_trial(forecaster: ProductForecaster) -> Column:
    def is_default(trial: Column) -> Column:
        return (
            F.struct(*(trial[name].alias(name) for name in forecaster.default_settings))
            == forecaster.settings()
        )

    return F.get(F.filter(forecaster.name, is_default), 0)


def blend_trials(
    trials: DataFrame, forecasters: Sequence[ProductForecaster], metric: str = "mae"
) -> DataFrame:
    """Compute the validation score of every blend weight, using each product's best trials."""
    best_predictions = {
        f"{model.name}_prediction": best_trial(model)["predicted"]
        for model in forecasters
    }
    return blending.weight_trials(
        series.explode_targets(trials, best_predictions), metric
    )


def best_settings(
    trials: DataFrame, forecasters: Sequence[ProductForecaster], metric: str = "mae"
) -> DataFrame:
    """Return each forecaster's best settings per product, with that trial's error as ``<name>_<metric>``."""
    return trials.select(
        "stock_code",
        *(
            best_trial(model)[name].alias(name)
            for model in forecasters
            for name in model.search_space
        ),
        *(
            best_trial(model)["error"].alias(f"{model.name}_{metric}")
            for model in forecasters
        ),
    )
