"""Test benchmarks, ensembles and tuning against their component forecasters."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    beats_naive_baseline,
    read_csv_records,
    make_demand_rows,
    eligible_products,
    read_json_records,
    run_duckdb_query,
    collect_rows,
    read_demand_series,
    copy_with_inflated_holdout,
    write_tables,
)
from tillcast.models.boosted import BoostedForecaster
from tillcast.models.sequence import SequenceForecaster
from tillcast.models.tuning import build_validation_series
from tillcast.operators import series
from tillcast.plans import (
    baselines_sql,
    benchmarks,
    demand,
    forecasts,
    retraining,
    tuning,
)
from tillcast.plans.inputs import read_demand
from tillcast.settings import TRAINING_CUTOFF, ProductScope, TuningSearch
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.run_log import read_run_log

VALIDATION_CUTOFF = TRAINING_CUTOFF - timedelta(days=30)
WEIGHTS = [step / 20 for step in range(21)]


def get_eligible_products_longer_than(data_dir: str, num_rows: int) -> set[str]:
    return {
        code
        for code, history in read_demand_series(data_dir).items()
        if len(history) > num_rows
    } & eligible_products(data_dir)


def run_validation_forecast(spark, data_dir: str, job, **settings) -> pd.DataFrame:
    """Forecast the last 30 training days with `job`, keeping tunable products with a complete validation window."""
    histories = read_demand_series(data_dir)
    complete_products = {
        code
        for code in get_eligible_products_longer_than(data_dir, 75)
        if histories[code][-31][0] == VALIDATION_CUTOFF
    }
    actual_df = read_demand(spark, data_dir).withColumnRenamed(
        "demand_date", "forecast_date"
    )
    forecast_df = job(spark, data_dir, cutoff=VALIDATION_CUTOFF, **settings)
    predictions = forecast_df.join(
        actual_df, ["stock_code", "forecast_date"]
    ).toPandas()
    return predictions[predictions.stock_code.isin(complete_products)]


def errors(actuals: pd.DataFrame, predicted: pd.Series) -> pd.Series:
    return (actuals.demand - predicted).abs().groupby(actuals.stock_code).mean()


def test_benchmark_baselines_match_sql_and_learned_models_outperform_them(
    spark, small, out
):
    leaderboard = (
        benchmarks.model_benchmark(spark, small, out).toPandas().set_index("model_name")
    )
    scores = run_duckdb_query(small, baselines_sql.BASELINE_PRODUCT_SCORES).to_pandas()
    scores = scores[
        scores.stock_code.isin(eligible_products(small))
        & (scores.model_name != "seasonal_naive")
    ]
    expected = scores.groupby("model_name").agg(
        {"stock_code": "size", **dict.fromkeys(leaderboard.columns[1:], "mean")}
    )

    assert_same_rows(
        leaderboard.drop(["additive", "boosted"]).itertuples(), expected.itertuples()
    )
    assert (
        max(leaderboard.mae["additive"], leaderboard.mae["boosted"])
        < expected.mae.min()
    )
    assert [
        row["model_name"] for row in read_csv_records(f"{out}/model_comparison")
    ] == list(leaderboard.mae.sort_values().index)
    (summary,) = read_json_records(f"{out}/best_model_summary")
    assert summary["best_model"]["model_name"] == leaderboard.mae.idxmin()
    assert summary["gain_over_baseline_pct"] == pytest.approx(
        100 * (1 - leaderboard.mae.min() / leaderboard.mae["naive"])
    )
    assert spark.read.parquet(f"{out}/benchmark_predictions").count() == 6 * 30 * len(
        eligible_products(small)
    )


def test_benchmark_continues_after_model_failure(spark, awkward, out, monkeypatch):
    expected_df = benchmarks.model_benchmark(spark, awkward).where(
        "model_name != 'boosted'"
    )
    monkeypatch.setattr(BoostedForecaster, "learn", lambda *args: 1 / 0)
    leaderboard_df = benchmarks.model_benchmark(spark, awkward, out)
    status = (
        spark.read.parquet(f"{out}/benchmark_status")
        .toPandas()
        .set_index(["stock_code", "model_name"])
        .status
    )
    fallback_predictions = (
        spark.read.parquet(f"{out}/benchmark_predictions")
        .where("model_name = 'boosted'")
        .toPandas()
    )

    assert {row.model_name for row in expected_df.collect()} == {
        "naive",
        "ma_7",
        "ma_14",
        "ma_28",
        "additive",
    }
    assert_same_rows(leaderboard_df.where("model_name != 'boosted'"), expected_df)
    assert set(fallback_predictions.stock_code) == {"YOUNG1", "YOUNG30", "YOUNG31"}
    assert len(status) == 6 * len(eligible_products(awkward))
    assert [status["W1", "boosted"], status["W1", "additive"]] == ["failed", "ok"]
    assert [status["YOUNG1", "naive"], status["YOUNG1", "additive"]] == [
        "ok",
        "short_history",
    ]


def test_blend_weights_minimise_validation_mae(spark, small, out):
    scores = benchmarks.ensemble_benchmark(spark, small, out).toPandas()
    predictions = run_validation_forecast(spark, small, forecasts.hybrid_forecast)
    mae_by_weight = pd.DataFrame(
        {
            w: errors(
                predictions,
                w * predictions.additive_prediction
                + (1 - w) * predictions.sequence_prediction,
            )
            for w in WEIGHTS
        }
    )
    weights = scores.groupby("stock_code").additive_weight.first()

    assert (
        weights[mae_by_weight.index].to_dict() == mae_by_weight.idxmin(axis=1).to_dict()
    )
    assert_same_rows(spark.read.parquet(f"{out}/blend_weights"), weights.items())
    assert (
        spark.read.parquet(f"{out}/blend_predictions").count()
        == scores.scored_days.sum()
    )
    (summary,) = read_json_records(f"{out}/blend_summary")
    assert summary["mean_additive_weight"] == pytest.approx(weights.mean())
    assert (
        summary["best_model"]["model_name"]
        == read_csv_records(f"{out}/blend_leaderboard")[0]["model_name"]
    )


def test_ensemble_benchmark_handles_edge_case_series(spark, awkward, tmp_path, out):
    scores = benchmarks.ensemble_benchmark(spark, awkward, out).toPandas()
    mae = scores.pivot(index="stock_code", columns="model_name", values="mae")
    weights = scores.groupby("stock_code").additive_weight.first()
    scored_days = (
        run_duckdb_query(awkward, baselines_sql.BASELINE_PRODUCT_SCORES)
        .to_pandas()
        .groupby("stock_code")
        .scored_days.first()
    )
    expected = scored_days[
        scored_days.index.isin(get_eligible_products_longer_than(awkward, 30))
    ]

    assert set(zip(scores.stock_code, scores.scored_days)) == set(expected.items())
    assert (
        mae.ensemble <= weights * mae.additive + (1 - weights) * mae.sequence + 1e-9
    ).all()
    assert set(weights[["YOUNG31", "YOUNG70"]]) == {0.5}
    assert "YOUNG30" in set(
        spark.read.parquet(f"{out}/blend_skipped_products").toPandas().stock_code
    )
    inflated_holdout_scores = benchmarks.ensemble_benchmark(
        spark, copy_with_inflated_holdout(awkward, tmp_path)
    ).toPandas()
    assert (
        inflated_holdout_scores.groupby("stock_code")
        .additive_weight.first()
        .equals(weights)
    )


def test_three_model_ensemble_weights_by_inverse_mae_and_writes_inventory_plan(
    spark, small, out
):
    predictions = benchmarks.three_model_ensemble_run(spark, small, out).toPandas()
    inverse_maes = {
        row["model_name"]: 1 / float(row["val_mae"])
        for row in read_csv_records(f"{out}/ensemble_weights")
    }
    products = get_eligible_products_longer_than(small, 60)
    histories = read_demand_series(small)
    demands = {
        code: np.array([units for _, units in histories[code]]) for code in products
    }
    baseline_mae = np.mean(
        [np.abs(y[-30:] - y[-58:-30].mean()) for y in demands.values()]
    )

    assert predictions.groupby("stock_code").size().to_dict() == dict.fromkeys(
        products, 30
    )
    assert 1 / inverse_maes["baseline"] == pytest.approx(baseline_mae)
    assert np.allclose(
        predictions.baseline_prediction,
        predictions.stock_code.map(
            {code: y[-28:].mean() for code, y in demands.items()}
        ),
    )
    for model, inverse_mae in inverse_maes.items():
        assert np.allclose(
            predictions[f"{model}_weight"], inverse_mae / sum(inverse_maes.values())
        )
    assert np.allclose(
        predictions.predicted_demand,
        sum(
            predictions[f"{model}_weight"] * predictions[f"{model}_prediction"]
            for model in inverse_maes
        ),
    )
    assert beats_naive_baseline(predictions, small)
    planned_demand = {
        row["stock_code"]: float(row["total_forecast"])
        for row in read_csv_records(f"{out}/inventory_recommendations")
    }
    assert planned_demand == pytest.approx(
        predictions.groupby("stock_code").predicted_demand.sum().to_dict()
    )
    assert {
        row["model_name"] for row in read_csv_records(f"{out}/ensemble_comparison")
    } == {"ensemble", *inverse_maes}
    (summary,) = read_json_records(f"{out}/ensemble_summary")
    assert sum(level["products"] for level in summary["stock"]) == len(products)
    assert len(read_csv_records(f"{out}/stockout_risk")) == len(products)


def test_holdout_does_not_leak_into_ensemble_fits_or_weights(spark, awkward, tmp_path):
    ensemble_df = benchmarks.three_model_ensemble_run(spark, awkward)
    assert set(ensemble_df.toPandas().stock_code) == get_eligible_products_longer_than(
        awkward, 60
    )
    assert_same_rows(
        benchmarks.three_model_ensemble_run(
            spark, copy_with_inflated_holdout(awkward, tmp_path)
        ),
        ensemble_df,
    )


@pytest.mark.parametrize(
    "job",
    [
        benchmarks.model_benchmark,
        benchmarks.ensemble_benchmark,
        benchmarks.three_model_ensemble_run,
        tuning.tune_additive_model,
        tuning.tune_sequence_model,
        tuning.tune_forecasters,
        tuning.tuned_model_comparison,
        retraining.promoted_model_forecast,
        forecasts.learned_rolling_backtest,
    ],
)
def test_empty_demand_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()


@pytest.mark.parametrize(
    ("search", "forecast", "settings"),
    [
        (
            tuning.tune_additive_model,
            forecasts.additive_forecast,
            {"trend_flexibility": 0.5, "seasonality_strength": 1.0},
        ),
        (tuning.tune_sequence_model, forecasts.sequence_forecast, {"lookback": 45}),
    ],
)
def test_trial_mae_matches_forecast_with_same_hyperparameters(
    spark, small, search, forecast, settings
):
    trials = search(spark, small).toPandas()
    predictions = run_validation_forecast(spark, small, forecast, **settings)
    expected = errors(predictions, predictions.predicted_demand)
    naive_forecast = predictions.stock_code.map(
        {
            code: rows[-1][1]
            for code, rows in read_demand_series(small, VALIDATION_CUTOFF).items()
        }
    )

    matching_trials = trials[
        (trials[list(settings)] == pd.Series(settings)).all(axis=1)
    ].set_index("stock_code")
    assert matching_trials.val_mae[expected.index].to_dict() == pytest.approx(
        expected.to_dict()
    )
    assert (trials.groupby("stock_code").val_mae.std() > 1e-4).mean() > 0.9
    best_trials = trials[trials.is_best].set_index("stock_code")
    assert (
        best_trials.val_mae[expected.index].mean()
        < errors(predictions, naive_forecast).mean()
    )


def test_grid_searches_record_all_trials_and_agree_on_best_params(
    spark, awkward, tmp_path, out
):
    additive_trials, sequence_trials = (
        job(spark, awkward, out).toPandas()
        for job in (tuning.tune_additive_model, tuning.tune_sequence_model)
    )
    best_params = tuning.tune_forecasters(
        spark, copy_with_inflated_holdout(awkward, tmp_path)
    ).toPandas()
    products = get_eligible_products_longer_than(awkward, 75)
    histories = read_demand_series(awkward)

    assert (
        sequence_trials.train_windows
        == sequence_trials.stock_code.map(histories).map(len)
        - 30
        - sequence_trials.lookback
    ).all()
    assert (
        best_params.ensemble_mae
        <= best_params[["additive_mae", "sequence_mae"]].min(axis=1) + 1e-4
    ).all()
    assert set(best_params.additive_weight) <= set(WEIGHTS)
    searches = {
        "additive": (
            additive_trials,
            12,
            ["trend_flexibility", "seasonality_strength"],
        ),
        "sequence": (sequence_trials, 3, ["lookback"]),
    }
    for model, (trials, grid_size, param_names) in searches.items():
        assert trials.groupby("stock_code").size().to_dict() == dict.fromkeys(
            products, grid_size
        )
        assert (
            spark.read.parquet(f"{out}/{model}_trials").count() == len(trials)
            and np.isfinite(trials.val_mae).all()
        )
        best_trials = trials.sort_values(["val_mae", *param_names]).drop_duplicates(
            "stock_code"
        )
        assert set(best_trials.index) == set(trials.index[trials.is_best])
        assert_same_rows(
            best_params[["stock_code", *param_names, f"{model}_mae"]].itertuples(
                index=False
            ),
            best_trials[["stock_code", *param_names, "val_mae"]].itertuples(
                index=False
            ),
        )


def test_scope_limits_tuning_to_named_or_top_products(spark, small):
    def get_tuned_products(scope: ProductScope) -> set[str]:
        return set(
            tuning.tune_sequence_model(spark, small, scope=scope).toPandas().stock_code
        )

    top_codes = [
        row.stock_code
        for row in demand.top_eligible_products(spark, small, count=5)
        .orderBy("place")
        .collect()
    ]
    ineligible_code = min(read_demand_series(small).keys() - eligible_products(small))

    assert get_tuned_products(ProductScope(top_products=5)) == set(top_codes)
    assert get_tuned_products(
        ProductScope(stock_codes=[top_codes[4], ineligible_code, "unknown"])
    ) == {top_codes[4]}
    assert get_tuned_products(
        ProductScope(stock_codes=top_codes[2:], top_products=1)
    ) == {top_codes[2]}


def test_tuning_rejects_history_after_cutoff(spark, tiny):
    leaky_df = series.pack_series(
        read_demand(spark, tiny), TRAINING_CUTOFF + timedelta(days=1)
    )
    with pytest.raises(PySparkException, match="after the cutoff 2011-11-09"):
        build_validation_series(leaky_df, TRAINING_CUTOFF, 30).collect()


def test_tuning_run_is_idempotent_and_forecasts_use_tuned_params(spark, tiny, out):
    for _ in range(2):
        best_params = tuning.tune_forecasters(
            spark, tiny, out, run_id="sweep"
        ).toPandas()
    run_dir = f"{out}/run_sweep"
    comparison = {
        (row["period_name"], row["model_name"]): float(row["mae"])
        for row in read_csv_records(f"{run_dir}/model_comparison")
    }
    logged_mae_df = read_run_log(OutputFolder(spark, out), tuning.EXPERIMENT).where(
        "entry_name = 'MAE'"
    )

    assert len(comparison) == 12
    assert comparison["validation", "tuned_ensemble"] == pytest.approx(
        best_params.ensemble_mae.mean()
    )
    for model in ("additive", "sequence"):
        assert (
            comparison["validation", f"tuned_{model}"]
            <= comparison["validation", f"default_{model}"]
        )
    holdout_maes = [
        (f"sweep/{model}", mae)
        for (period, model), mae in comparison.items()
        if period == "holdout"
    ]
    assert_same_rows(logged_mae_df.select("run_id", "number_value"), holdout_maes)
    assert_same_rows(
        (row.values() for row in read_json_records(f"{run_dir}/best_parameters")),
        best_params.itertuples(index=False),
    )
    assert len(
        collect_rows(spark.read.parquet(f"{run_dir}/weight_search"))
    ) == 21 * len(best_params)
    (manifest,) = read_json_records(f"{run_dir}/model_manifest")
    assert (
        manifest["selected_model"] == "tuned_ensemble"
        and manifest["timeline"]["validation_start"] == "2011-10-11"
    )

    actual_df = read_demand(spark, tiny).withColumnRenamed(
        "demand_date", "forecast_date"
    )
    for job in (forecasts.hybrid_forecast, forecasts.all_model_forecasts):
        predictions = (
            job(spark, tiny, tuned_dir=run_dir)
            .join(actual_df, ["stock_code", "forecast_date"])
            .toPandas()
        )
        predictions = predictions[
            predictions.stock_code.isin(best_params.stock_code)
            & (predictions.get("model_name", "production") == "production")
        ]
        assert errors(
            predictions, predictions.predicted_demand
        ).mean() == pytest.approx(comparison["holdout", "tuned_ensemble"])


def test_compares_tuned_models_with_defaults_and_baseline(spark, awkward, out):
    assert tuning.read_model_comparison(spark, out).isEmpty()
    leaderboard = (
        tuning.tuned_model_comparison(spark, awkward, out)
        .toPandas()
        .set_index(["period_name", "model_name"])
    )
    best_params = pd.DataFrame(read_json_records(f"{out}/best_parameters"))
    histories = read_demand_series(awkward)
    demands = [
        np.array([units for _, units in histories[code]])
        for code in get_eligible_products_longer_than(awkward, 75)
    ]
    scores = run_duckdb_query(
        awkward, baselines_sql.BASELINE_PRODUCT_SCORES
    ).to_pandas()
    scores = scores[
        scores.stock_code.isin(best_params.stock_code) & (scores.model_name == "ma_28")
    ]

    assert len(leaderboard) == 14 and set(leaderboard.products["validation"]) == {
        len(demands)
    }
    baseline_mae = np.mean([np.abs(y[-30:] - y[-58:-30].mean()) for y in demands])
    assert leaderboard.mae["validation", "ma_28"] == pytest.approx(baseline_mae)
    assert leaderboard.mae["holdout", "ma_28"] == pytest.approx(scores.mae.mean())
    tuned_maes = {
        "additive": best_params.additive_mae,
        "sequence": best_params.sequence_mae,
        "hybrid": best_params.ensemble_mae,
    }
    for model, mae in tuned_maes.items():
        assert leaderboard.mae["validation", f"{model}_tuned"] == pytest.approx(
            mae.mean()
        )
        assert mae.mean() <= leaderboard.mae["validation", f"{model}_default"]
    exported_maes = [
        float(row["mae"]) for row in read_csv_records(f"{out}/holdout_comparison")
    ]
    assert exported_maes == sorted(leaderboard.mae["holdout"])


@pytest.mark.parametrize("metric", ["RMSE", "sMAPE"])
def test_metric_and_grid_are_configurable(spark, tiny, metric):
    trials = tuning.tune_sequence_model(
        spark, tiny, search=TuningSearch(metric, lookback=[7])
    ).toPandas()
    predictions = run_validation_forecast(
        spark, tiny, forecasts.sequence_forecast, lookback=7
    )
    abs_error = (predictions.demand - predictions.predicted_demand).abs()
    expected = {
        "RMSE": (abs_error**2).groupby(predictions.stock_code).mean() ** 0.5,
        "sMAPE": (
            200 * abs_error / (predictions.demand + predictions.predicted_demand + 1e-8)
        )
        .groupby(predictions.stock_code)
        .mean(),
    }[metric]

    assert set(trials.lookback) == {7, 30}
    actual = trials[trials.lookback == 7].set_index("stock_code")[
        f"val_{metric.lower()}"
    ]
    assert actual[expected.index].to_dict() == pytest.approx(expected.to_dict())
    with pytest.raises(ValueError, match="Unknown tuning metric"):
        TuningSearch("accuracy")


def test_failed_fit_is_recorded_without_blocking_other_products(
    spark, tmp_path, out, monkeypatch
):
    original_learn = SequenceForecaster.learn

    def failing_learn(forecaster, days, units, candidates):
        if units[0] == 13:
            raise ValueError("unlucky")
        return original_learn(forecaster, days, units, candidates)

    monkeypatch.setattr(SequenceForecaster, "learn", failing_learn)
    history = make_demand_rows("GOOD", [3, 5] * 100) + make_demand_rows(
        "BAD", [13, 5] * 100
    )
    data_dir = write_tables(tmp_path / "data", demand_history=history, shop_holidays=[])

    assert set(
        tuning.tuned_model_comparison(spark, data_dir, out).toPandas().products
    ) == {1}
    assert collect_rows(spark.read.parquet(f"{out}/failed_fits")) == [
        ("BAD", "sequence", "ValueError: unlucky")
    ]


def test_validation_based_promotion_selects_forecast_model(
    spark, awkward, tmp_path, out
):
    inflated_holdout_dir = copy_with_inflated_holdout(awkward, tmp_path / "data")
    promoted_df = retraining.promoted_model_forecast(
        spark, awkward, out, run_id="a", min_improvement_pct=-99.0
    )
    rejected_df = retraining.promoted_model_forecast(
        spark, inflated_holdout_dir, min_improvement_pct=99.0
    )
    forecast_cols = "stock_code", "forecast_date", "predicted_demand"
    saved_model_forecast_df = forecasts.forecast_from_saved_models(
        OutputFolder(spark, f"{out}/run_a/active_model")
    )

    assert_same_rows(
        *(
            df.drop("active_model", "predicted_demand")
            for df in (promoted_df, rejected_df)
        )
    )
    assert_same_rows(
        rejected_df.select(*forecast_cols),
        forecasts.hybrid_forecast(spark, awkward).select(*forecast_cols),
    )
    assert_same_rows(
        promoted_df.select(*forecast_cols),
        saved_model_forecast_df.select(*forecast_cols),
    )
    predictions = promoted_df.toPandas()
    is_default = (
        predictions[["trend_flexibility", "seasonality_strength", "lookback"]]
        == [0.05, 10, 30]
    ).all(axis=1)
    differs_from_production = (
        predictions.predicted_demand != predictions.production_prediction
    )
    assert set(predictions.active_model) == {
        "candidate"
    } and predictions.predicted_demand.equals(predictions.candidate_prediction)
    assert (
        differs_from_production[~is_default].any()
        and not differs_from_production[is_default].any()
    )
    assert is_default[~predictions.stock_code.isin(eligible_products(awkward))].all()
