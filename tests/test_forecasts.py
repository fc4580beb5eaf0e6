"""Tests for the trained forecasters: known patterns, reference implementations, holdout accuracy and isolation."""

from datetime import date, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    INF,
    assert_same_rows,
    beats_naive_baseline,
    make_demand_rows,
    get_file_mtimes,
    create_df,
    collect_rows,
    read_demand_series,
    stopping_at,
    read_table_rows,
    write_tables,
)
from tillcast.models.per_product import ProductForecaster
from tillcast.models.sequence import SequenceForecaster
from tillcast.operators import series
from tillcast.plans import baselines, forecasts
from tillcast.plans.inputs import read_demand
from tillcast.settings import TRAINING_CUTOFF, ModelWeights, backtest_cutoffs
from tillcast.sources.outputs import OutputFolder

# Minimum number of history rows each job requires per product.
JOBS = {
    forecasts.additive_forecast: 2,
    forecasts.sequence_forecast: 31,
    forecasts.autoregressive_forecast: 31,
    forecasts.hybrid_forecast: 31,
    forecasts.boosted_recursive_forecast: 1,
}
PER_PRODUCT_JOBS = [forecasts.additive_forecast, forecasts.sequence_forecast]
DOUBLE_DEMAND_SCHEMA = (
    "demand_date date, stock_code string, description string, demand double"
)


def days_after(day: date, count: int = 30) -> list[date]:
    return [day + timedelta(days=step) for step in range(1, count + 1)]


def collect_predictions(forecast_df) -> list[float]:
    return [
        row.predicted_demand for row in forecast_df.orderBy("forecast_date").collect()
    ]


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize("job", JOBS)
def test_each_series_with_enough_history_is_forecast_from_its_last_date(
    spark, request, job, tables
):
    data_dir = request.getfixturevalue(tables)
    histories = read_demand_series(data_dir)
    expected = [
        (code, day)
        for code, rows in histories.items()
        if len(rows) >= JOBS[job]
        for day in days_after(rows[-1][0])
    ]

    forecast_pdf = job(spark, data_dir).toPandas()

    assert sorted(zip(forecast_pdf.stock_code, forecast_pdf.forecast_date)) == sorted(
        expected
    )
    values = forecast_pdf.select_dtypes(float)
    assert (np.isfinite(values) & (values >= 0)).all(axis=None)
    for row in forecast_pdf.itertuples():
        demands = [units for _, units in histories[row.stock_code]]
        assert row.predicted_demand <= 3 * max(demands)
        if job is forecasts.boosted_recursive_forecast:
            assert row.method == ("boosted" if len(demands) >= 38 else "ma_28")
            assert row.method == "boosted" or row.predicted_demand == pytest.approx(
                np.mean(demands[-28:])
            )
        if job is forecasts.sequence_forecast:
            assert row.predicted_demand >= min(demands)
            assert len(set(demands)) > 1 or row.predicted_demand == demands[0]


@pytest.mark.parametrize("job", [*JOBS, forecasts.mixed_ensemble_forecast])
def test_forecast_beats_naive_baseline_on_holdout(spark, small, job):
    assert beats_naive_baseline(job(spark, small).toPandas(), small)


@pytest.mark.parametrize(
    "job", [*PER_PRODUCT_JOBS, forecasts.boosted_recursive_forecast]
)
def test_forecast_ignores_other_products_and_rows_after_cutoff(
    spark, small, tmp_path, job
):
    code = max(read_demand_series(small).items(), key=lambda item: len(item[1]))[0]
    rows = [
        row
        for row in read_table_rows(small, "demand_history")
        if row[1] == code and row[0] <= TRAINING_CUTOFF
    ]
    single_product_dir = write_tables(
        tmp_path,
        demand_history=rows[::-1],
        shop_holidays=read_table_rows(small, "shop_holidays"),
    )
    assert collect_predictions(job(spark, single_product_dir)) == collect_predictions(
        job(spark, small).where(F.col("stock_code") == code)
    )


@pytest.mark.parametrize("job", PER_PRODUCT_JOBS)
def test_skipped_products_are_recorded_without_failing_the_job(
    spark, tmp_path, out, job
):
    rows = (
        make_demand_rows("GOOD", [3] * 40)
        + make_demand_rows("BROKEN", [3] * 39 + [INF])
        + make_demand_rows("SHORT", [3])
    )
    rows += make_demand_rows("UNBORN", [3], TRAINING_CUTOFF + timedelta(days=1))
    create_df(spark, rows, DOUBLE_DEMAND_SCHEMA).write.parquet(
        f"{write_tables(tmp_path, shop_holidays=[])}/demand_history.parquet"
    )

    assert set(job(spark, str(tmp_path), out).toPandas().stock_code) == {"GOOD"}
    skipped_df = spark.read.parquet(f"{out}/*_skipped_products").select(
        "stock_code", "history_rows", "status"
    )
    assert_same_rows(
        skipped_df,
        [
            ("BROKEN", 40, "failed"),
            ("SHORT", 1, "short_history"),
            ("UNBORN", 0, "short_history"),
        ],
    )


def test_additive_model_recovers_trend_seasonality_and_holidays(spark, tmp_path):
    holidays = [date(2009, 11, 23), date(2010, 11, 22), date(2011, 11, 21)]

    def compute_true_demand(day: date) -> int:
        t = (day - date(2009, 1, 1)).days
        seasonality = 80 * np.sin(2 * np.pi * t / 365.25) - 200 * (day.weekday() == 5)
        return round(500 + 0.3 * t + seasonality + 300 * (day in holidays))

    history = make_demand_rows(
        "A",
        [
            compute_true_demand(day)
            for day in days_after(TRAINING_CUTOFF - timedelta(days=1000), 1000)
        ],
    )
    data_dir = write_tables(
        tmp_path,
        demand_history=history,
        shop_holidays=[(day, "Fair") for day in holidays],
    )
    expected = [compute_true_demand(day) for day in days_after(TRAINING_CUTOFF)]
    assert collect_predictions(
        forecasts.additive_forecast(spark, data_dir)
    ) == pytest.approx(expected, rel=0.01)

    trend_only = collect_predictions(
        forecasts.additive_forecast(spark, data_dir, effects=[])
    )
    assert np.diff(trend_only).std() == pytest.approx(0, abs=1e-9)
    with pytest.raises(ValueError, match="not monthly"):
        forecasts.additive_forecast(spark, data_dir, effects=["monthly"])


def test_larger_hyperparameters_weaken_additive_model_regularisation(spark, tmp_path):
    rng = np.random.default_rng(3)
    values = [
        int(100 + 2 * max(day - 120, 0) + 30 * (day % 7 == 0) + rng.normal(0, 15))
        for day in range(200)
    ]
    data_dir = write_tables(
        tmp_path, demand_history=make_demand_rows("A", values), shop_holidays=[]
    )

    def predict(flexibility: float, strength: float) -> np.ndarray:
        params = {"trend_flexibility": flexibility, "seasonality_strength": strength}
        return np.array(
            collect_predictions(forecasts.additive_forecast(spark, data_dir, **params))
        )

    assert predict(5.0, 0.01).mean() > predict(0.001, 0.01).mean() + 20
    assert np.diff(predict(5.0, 10.0)).std() > 5 * np.diff(predict(5.0, 0.01)).std()
    with pytest.raises(ValueError, match="positive"):
        predict(0.0, 1.0)


def test_additive_prediction_interval_has_about_80_percent_coverage(spark, small):
    actuals_df = read_demand(spark, small).withColumnRenamed(
        "demand_date", "forecast_date"
    )
    joined_pdf = (
        forecasts.additive_forecast(spark, small)
        .join(actuals_df, ["stock_code", "forecast_date"])
        .toPandas()
    )
    assert joined_pdf.predicted_demand.between(
        joined_pdf.lower_bound, joined_pdf.upper_bound
    ).all()
    assert (
        0.72
        <= joined_pdf.demand.between(
            joined_pdf.lower_bound, joined_pdf.upper_bound
        ).mean()
        <= 0.9
    )
    assert (
        joined_pdf.groupby(pd.to_datetime(joined_pdf.forecast_date).dt.day_name())
        .predicted_demand.mean()
        .idxmin()
        == "Saturday"
    )


def test_sequence_model_continues_a_weekly_pattern(spark, tmp_path):
    weekly_pattern = [40, 55, 70, 60, 90, 10, 30]
    data_dir = write_tables(
        tmp_path, demand_history=make_demand_rows("A", weekly_pattern * 100)
    )
    assert collect_predictions(
        forecasts.sequence_forecast(spark, data_dir, horizon=14)
    ) == pytest.approx(weekly_pattern * 2, abs=1)


@pytest.mark.parametrize("job", [*PER_PRODUCT_JOBS, forecasts.hybrid_forecast])
def test_intermittent_demand_forecast_preserves_total_volume(spark, tmp_path, job):
    monthly_pattern = [0] * 14 + [300] + [0] * 15
    data_dir = write_tables(
        tmp_path,
        demand_history=make_demand_rows("A", monthly_pattern * 24),
        shop_holidays=[],
    )
    assert sum(collect_predictions(job(spark, data_dir))) == pytest.approx(
        300, rel=0.15
    )


def test_sequence_model_feeds_its_predictions_back_unchanged():
    doubling_model = {
        "last_day": 0,
        "lowest": 5,
        "spread": 10,
        "intercept": 0,
        "weights": [0, 2],
        "recent": [0, 1],
    }
    assert SequenceForecaster().project(doubling_model, np.arange(1, 5))[
        "predicted"
    ].tolist() == [25, 45, 85, 165]


def brute_force_autoregression(data_dir: str) -> list[tuple]:
    histories = {
        code: rows
        for code, rows in read_demand_series(data_dir).items()
        if len(rows) > 30
    }
    demands = {
        code: np.array([units for _, units in rows], float)
        for code, rows in histories.items()
    }
    scaled = {
        code: list((units - units.min()) / (np.ptp(units) or 1))
        for code, units in demands.items()
    }
    samples = np.array(
        [
            [1, *values[end - 30 : end + 1]]
            for values in scaled.values()
            for end in range(30, len(values))
        ]
    )
    coefficients = np.linalg.lstsq(samples[:, :-1], samples[:, -1])[0]
    expected = []
    for code, values in scaled.items():
        for step, day in enumerate(days_after(histories[code][-1][0]), 1):
            values.append(max(coefficients @ [1, *values[-30:]], 0))
            expected.append(
                (
                    code,
                    day,
                    step,
                    float(demands[code].min() + values[-1] * np.ptp(demands[code])),
                )
            )
    return expected


def test_pooled_autoregression_is_exact_least_squares(spark, awkward):
    assert_same_rows(
        forecasts.autoregressive_forecast(spark, awkward),
        brute_force_autoregression(awkward),
    )


@pytest.mark.parametrize(
    "values",
    [[(7 * n * n) % 23 for n in range(36)], [1, 5, 2, 0, 9, 9, 3] * 20, [4] * 50],
)
def test_underdetermined_autoregression_uses_minimum_norm_solution(
    spark, tmp_path, values
):
    data_dir = write_tables(tmp_path, demand_history=make_demand_rows("A", values))
    assert_same_rows(
        forecasts.autoregressive_forecast(spark, data_dir),
        brute_force_autoregression(data_dir),
    )


def test_hybrid_is_the_mean_of_its_saved_components(spark, awkward, out):
    hybrid_df = forecasts.hybrid_forecast(spark, awkward, out)
    join_keys = ["stock_code", "forecast_date"]
    additive_df = forecasts.additive_forecast(spark, awkward).withColumnRenamed(
        "predicted_demand", "a"
    )
    sequence_df = forecasts.sequence_forecast(spark, awkward).withColumnRenamed(
        "predicted_demand", "s"
    )
    expected_df = additive_df.join(sequence_df, join_keys).selectExpr(
        *join_keys, "a", "s", "(a + s) / 2", "lower_bound", "upper_bound"
    )

    assert sorted(collect_rows(hybrid_df)) == sorted(collect_rows(expected_df))
    assert_same_rows(
        forecasts.forecast_from_saved_models(OutputFolder(spark, out)), hybrid_df
    )
    saved_params_df = spark.read.parquet(f"{out}/hybrid_models").select(
        "cutoff", "trend_flexibility", "seasonality_strength", "lookback"
    )
    assert set(collect_rows(saved_params_df)) == {(TRAINING_CUTOFF, 0.05, 10.0, 30)}


def test_mixed_ensemble_renormalises_weights_over_fitted_models(spark, awkward):
    keys = ["stock_code", "forecast_date"]
    components = {
        "additive": forecasts.additive_forecast(spark, awkward),
        "sequence": forecasts.sequence_forecast(spark, awkward),
        "boosted": forecasts.boosted_recursive_forecast(spark, awkward),
        "baseline": baselines.moving_average_forecasts(spark, awkward, windows=[28]),
    }
    components_pdf = pd.DataFrame(
        {
            name: df.toPandas().set_index(keys).predicted_demand
            for name, df in components.items()
        }
    )
    weights = [4.0, 3.0, 2.0, 1.0]
    expected = (components_pdf * weights).sum(axis=1) / (
        components_pdf.notna() * weights
    ).sum(axis=1)

    ensemble_pdf = (
        forecasts.mixed_ensemble_forecast(
            spark, awkward, weights=ModelWeights(*weights)
        )
        .toPandas()
        .set_index(keys)
    )

    assert components_pdf.isna().any(axis=None)
    assert ensemble_pdf.predicted_demand.to_dict() == pytest.approx(expected.to_dict())
    assert ensemble_pdf.lower_bound.isna().equals(
        ensemble_pdf.additive_prediction.isna()
    )


def test_all_model_forecasts_match_individual_model_forecasts(spark, awkward):
    table = forecasts.all_model_forecasts(spark, awkward).toArrow()
    jobs = {
        "additive": forecasts.additive_forecast,
        "sequence": forecasts.sequence_forecast,
        "boosted": forecasts.boosted_recursive_forecast,
        "baseline": partial(baselines.moving_average_forecasts, windows=[28]),
        "production": forecasts.hybrid_forecast,
    }
    actuals = {
        (day, code): float(units)
        for day, code, _, units in read_table_rows(awkward, "demand_history")
    }
    expected = []
    for model, job in jobs.items():
        for row in job(spark, awkward).collect():
            key = (row.forecast_date, row.stock_code)
            bounds = (
                (row.lower_bound, row.upper_bound)
                if model == "additive"
                else (None, None)
            )
            expected.append(
                (*key, model, actuals.get(key), row.predicted_demand, *bounds)
            )
    assert_same_rows(table, expected)


def test_ensemble_excludes_zero_weight_models(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        demand_history=make_demand_rows("A", [3] * 40) + make_demand_rows("SHORT", [3]),
    )
    ensemble_df = forecasts.mixed_ensemble_forecast(
        spark, data_dir, horizon=1, weights=ModelWeights(0, 2, 0, 0)
    )
    assert collect_rows(ensemble_df) == [
        ("A", TRAINING_CUTOFF + timedelta(days=1), 3.0, None, None, 3.0)
    ]
    for weights in ((0, 0, 0, 0), (1, -1, 1, 1)):
        with pytest.raises(ValueError, match="cannot be negative"):
            ModelWeights(*weights)


def test_backtest_windows_equal_forecasts_made_at_their_cutoffs(spark, awkward):
    backtest_df = forecasts.learned_rolling_backtest(spark, awkward)
    actuals = {
        (code, day): float(units)
        for day, code, _, units in read_table_rows(awkward, "demand_history")
    }
    expected = [
        (window, day, code, model, actuals[code, day], predicted)
        for window, cutoff in backtest_cutoffs().items()
        for code, day, *predictions in forecasts.hybrid_forecast(
            spark, awkward, cutoff=cutoff, horizon=250
        ).collect()
        if (code, day) in actuals and 1 <= (day - cutoff).days <= 30
        for model, predicted in zip(("additive", "sequence"), predictions)
    ]
    assert_same_rows(backtest_df, expected)


def test_resumed_backtest_reuses_completed_windows(spark, small, out):
    with stopping_at("Window_3"):
        forecasts.learned_rolling_backtest(spark, small, out)
    mtimes_before = get_file_mtimes(out)

    backtest_df = forecasts.learned_rolling_backtest(spark, small, out)

    assert (
        any("Window_1" in path for path in mtimes_before)
        and mtimes_before.items() <= get_file_mtimes(out).items()
    )
    assert_same_rows(backtest_df, forecasts.learned_rolling_backtest(spark, small))
    for (window, _), group_pdf in backtest_df.toPandas().groupby(
        ["window_name", "model_name"]
    ):
        assert beats_naive_baseline(group_pdf, small, backtest_cutoffs()[window])
    with pytest.raises(ValueError, match="cannot be resumed"):
        forecasts.learned_rolling_backtest(spark, small, out, horizon=7)


def test_custom_forecaster_runs_on_every_product(spark, tiny):
    class MedianForecaster(ProductForecaster):
        name = "median"
        default_settings = {"rows": 5}
        model_type = "struct<level: double>"

        def min_rows(self, settings):
            return 1

        def learn(self, days, demand, candidates):
            return [
                {"level": np.median(demand[-settings["rows"] :])}
                for settings in candidates
            ]

        def project(self, model, days):
            return {"predicted": np.full(len(days), model["level"])}

    packed_df = series.pack_history(read_demand(spark, tiny), TRAINING_CUTOFF, 2)
    expected = [
        (code, [np.median([units for _, units in rows[-5:]])] * 2)
        for code, rows in read_demand_series(tiny).items()
    ]
    assert_same_rows(
        packed_df.select("stock_code", MedianForecaster().forecast()["predicted"]),
        expected,
    )
