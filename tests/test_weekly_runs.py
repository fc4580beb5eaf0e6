"""Tests for the decision rules, outputs and restart handling of monitoring, promotion and retraining."""

import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_same_rows,
    read_csv_records,
    make_demand_rows,
    eligible_products,
    get_file_mtimes,
    create_df,
    read_json_records,
    run_duckdb_query,
    collect_rows,
    read_demand_series,
    stopping_at,
    read_table_rows,
    write_tables,
)
from tillcast.errors import DataQualityError, LeakageError
from tillcast.operators import drift, scoring
from tillcast.plans import (
    demand_sql,
    evaluation,
    forecasts,
    monitoring,
    monitoring_sql,
    retraining,
    retraining_sql,
    runs,
)
from tillcast.plans.inputs import read_demand
from tillcast.plans.runs_sql import LOG_FORECAST_RUNS
from tillcast.settings import (
    MONITORING_PERIODS,
    RETRAINING_PERIODS,
    TRAINING_CUTOFF,
    ProductScope,
    backtest_cutoffs,
)
from tillcast.sources import schemas
from tillcast.sources.outputs import OutputFolder, run_folder_name
from tillcast.sources.run_log import read_run_log

HOLDOUT_END = TRAINING_CUTOFF + timedelta(days=30)
STEADY_DEMAND = make_demand_rows("A", [10] * 500, HOLDOUT_END)
HIGH_DEMAND = make_demand_rows("B", [99] * 500, HOLDOUT_END)
SURGING_DEMAND = make_demand_rows("A", [10] * 400 + [30] * 100, HOLDOUT_END)


def make_weekly_backtest_rows(*weekly_predictions: float) -> list[tuple]:
    """Build backtest rows for two models, cycling through the weekly predictions with actual demand fixed at 100."""
    return [
        (
            window,
            cutoff + timedelta(days=day + 1),
            "A",
            model,
            100.0,
            weekly_predictions[day // 7 % len(weekly_predictions)],
        )
        for window, cutoff in backtest_cutoffs().items()
        for model in ("additive", "sequence")
        for day in range(28)
    ]


@pytest.mark.parametrize(
    ("change", "error"),
    [
        ({"reference_start": date(2011, 9, 1)}, ValueError),
        ({"current_start": date(2011, 11, 8)}, ValueError),
        ({"current_start": date(2011, 8, 11)}, LeakageError),
        ({"current_end": date(2011, 11, 10)}, LeakageError),
    ],
)
def test_invalid_periods_are_rejected(change, error):
    with pytest.raises(error):
        replace(MONITORING_PERIODS, **change)


def test_periods_shift_with_cutoff():
    shifted = RETRAINING_PERIODS.moved_to(date(2011, 11, 16))
    assert (shifted.current_start, shifted.current_end) == (
        date(2011, 10, 18),
        date(2011, 11, 14),
    )


def test_drift_score_is_shift_normalized_by_reference_stddev(spark):
    rows = [("reference", value, value, 5.0) for value in (1.0, 5.0)]
    rows += [("current", value, value + 3, 5.5) for value in (1.0, 5.0) * 3]
    features_df = create_df(
        spark, rows, "period_name string, same double, moved double, flat double"
    )
    scores_df = drift.feature_scores(features_df, ["same", "moved", "flat"]).select(
        "feature_name", "drift_score", "drift_detected"
    )
    assert_same_rows(
        scores_df, [("same", 0.0, False), ("moved", 1.5, True), ("flat", 500.0, True)]
    )


@pytest.mark.parametrize("last_day", [date(2011, 8, 1), date(2011, 11, 1)])
def test_no_drift_score_when_either_period_is_empty(spark, tmp_path, last_day):
    data_dir = write_tables(
        tmp_path, demand_history=make_demand_rows("A", [1, 5, 2], last_day)
    )
    for job in (monitoring.feature_drift, monitoring.approx_feature_drift):
        assert_same_rows(
            job(spark, data_dir),
            run_duckdb_query(data_dir, monitoring_sql.FEATURE_DRIFT),
        )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_approx_drift_is_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = collect_rows(run_duckdb_query(data_dir, monitoring_sql.FEATURE_DRIFT))
    exact = {
        name: (n, m, pytest.approx(score, abs=0.002)) for name, n, m, score, _ in scores
    }
    assert {
        row[0]: row[1:4]
        for row in collect_rows(monitoring.approx_feature_drift(spark, data_dir))
    } == exact


def test_approx_drift_falls_back_to_exact_for_low_variance_features(spark, tmp_path):
    values = [10**6 + (day * day) % 17 + 5 * (day > 300) for day in range(400)]
    data_dir = write_tables(tmp_path, demand_history=make_demand_rows("A", values))
    exact = {
        row[0]: row[3]
        for row in collect_rows(
            run_duckdb_query(data_dir, monitoring_sql.FEATURE_DRIFT)
        )
    }
    estimated = {
        row[0]: row[3]
        for row in collect_rows(monitoring.approx_feature_drift(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, abs=0.002)
    assert (
        estimated["demand"] == pytest.approx(exact["demand"], rel=1e-9)
        and exact["demand"] > 0.5
    )


def test_drift_table_lists_drifted_features_first(spark, small, out):
    scores = sorted(
        row[3]
        for row in collect_rows(run_duckdb_query(small, monitoring_sql.FEATURE_DRIFT))
    )
    monitoring.feature_drift(spark, small, out, threshold=(scores[4] + scores[5]) / 2)
    written_scores = [
        float(row["drift_score"]) for row in read_csv_records(f"{out}/feature_drift")
    ]
    assert written_scores == pytest.approx(scores[5:] + scores[:5])


def test_prediction_drift_distinguishes_noise_from_mean_shift(spark, tmp_path):
    rng = random.Random(5)
    means = {
        ("Window_1", "stable"): 50,
        ("Window_3", "stable"): 50,
        ("Window_1", "moved"): 50,
        ("Window_3", "moved"): 55,
    }
    rows = [
        (window, TRAINING_CUTOFF, str(n), model, None, rng.gauss(mean, 8))
        for (window, model), mean in means.items()
        for n in range(400)
    ]
    drift_df = monitoring.prediction_drift(
        spark, write_tables(tmp_path, backtest_predictions=rows)
    )
    assert dict(collect_rows(drift_df.select("model_name", "status"))) == {
        "stable": "STABLE",
        "moved": "DRIFT_DETECTED",
    }


@pytest.mark.parametrize(
    ("history", "predictions", "options", "performance", "verdict"),
    [
        (STEADY_DEMAND, [150.0], {}, "PERFORMANCE_CRITICAL", "MONITORING_HEALTHY"),
        (
            SURGING_DEMAND,
            [110.0],
            {},
            "PERFORMANCE_HEALTHY",
            "DRIFT_ALERT_PERFORMANCE_STABLE",
        ),
        (SURGING_DEMAND, [80.0], {}, "PERFORMANCE_DEGRADED", "RETRAINING_RECOMMENDED"),
        (
            SURGING_DEMAND,
            [80.0, 120.0],
            {"max_weekly_ape_pct": 15.0},
            "PERFORMANCE_HEALTHY",
            "RETRAINING_RECOMMENDED",
        ),
        (
            SURGING_DEMAND,
            [80.0],
            {"threshold": 1e9},
            "PERFORMANCE_DEGRADED",
            "MONITORING_HEALTHY",
        ),
        (
            STEADY_DEMAND,
            [80.0],
            {"drift_share": 0.0},
            "PERFORMANCE_DEGRADED",
            "RETRAINING_RECOMMENDED",
        ),
        (
            SURGING_DEMAND + HIGH_DEMAND,
            [80.0],
            {"scope": ProductScope(top_products=1)},
            "PERFORMANCE_DEGRADED",
            "MONITORING_HEALTHY",
        ),
        (
            SURGING_DEMAND[:300],
            [80.0],
            {},
            "PERFORMANCE_DEGRADED",
            "CRITICAL_SCHEMA_FAILURE",
        ),
        (SURGING_DEMAND, None, {}, "ACTUALS_PENDING", "DRIFT_ALERT_PERFORMANCE_STABLE"),
    ],
)
def test_monitoring_reports_performance_and_governance_status(
    spark, tmp_path, history, predictions, options, performance, verdict
):
    backtest_tables = (
        {"backtest_predictions": make_weekly_backtest_rows(*predictions)}
        if predictions
        else {}
    )
    data_dir = write_tables(tmp_path, demand_history=history, **backtest_tables)
    result = monitoring.weekly_monitoring_run(spark, data_dir, **options).first()
    assert (result.performance_status, result.governance_status) == (
        performance,
        verdict,
    )


def test_string_demand_column_fails_schema_audit(spark, tmp_path, out):
    string_demand_df = create_df(
        spark, STEADY_DEMAND, schemas.DEMAND_HISTORY
    ).withColumn("demand", F.col("demand").cast("string"))
    string_demand_df.write.parquet(f"{tmp_path}/data/demand_history.parquet")
    result = monitoring.weekly_monitoring_run(
        spark, f"{tmp_path}/data", out, run_id="w"
    ).first()
    (audit,) = read_json_records(f"{out}/run_w/quality_summary")
    assert (audit["mismatched_columns"], audit["status"]) == ("demand", "FAIL")
    assert result.governance_status == "CRITICAL_SCHEMA_FAILURE"


def test_restarted_monitoring_resumes_without_rewriting_outputs(spark, tiny, out):
    expected = collect_rows(
        monitoring.weekly_monitoring_run(spark, tiny, out, run_id="week/45")
    )
    with stopping_at("feature_scores"):
        monitoring.weekly_monitoring_run(spark, tiny, out, run_id="week:45")
    mtimes_before = get_file_mtimes(out)

    assert_same_rows(
        monitoring.weekly_monitoring_run(spark, tiny, out, run_id="week:45"), expected
    )

    assert (
        mtimes_before.items() < get_file_mtimes(out).items()
        and sum(path.is_dir() for path in Path(out).iterdir()) == 2
    )
    run_dir = f"{out}/{run_folder_name('week:45')}"
    (record,) = read_json_records(f"{run_dir}/governance")
    assert (record["run_id"], record["verdict"]["alert_level"]) == (
        "week:45",
        expected[0][-1],
    )
    assert read_json_records(f"{run_dir}/drift_summary") == [record["feature_drift"]]
    assert (
        len(read_json_records(f"{run_dir}/quality_summary")[0]["feature_statistics"])
        == 12
    )
    assert len(read_csv_records(f"{run_dir}/feature_drift")) == 12


@pytest.mark.parametrize(
    ("production", "candidate", "active"),
    [
        (107.0419, 101.3338, "candidate"),
        (100.0, 98.0, "production"),
        (100.0, 97.99, "candidate"),
        (0.0, 0.0, "production"),
    ],
)
def test_promotion_requires_improvement_above_two_percent(
    spark, production, candidate, active
):
    schema = "stock_code string, actual_demand double, production_prediction double, candidate_prediction double"
    predictions_df = create_df(spark, [("A", 0.0, production, candidate)], schema)
    assert scoring.decide_promotion(predictions_df).first().active_model == active


@pytest.mark.parametrize(
    ("required_pct", "statuses"),
    [
        (-99.0, ["SUPERSEDED", "ACTIVE_PRODUCTION"]),
        (99.0, ["ACTIVE_PRODUCTION", "REJECTED_CHALLENGER"]),
    ],
)
def test_promotion_writes_decision_and_both_model_statuses(
    spark, small, out, required_pct, statuses
):
    decision = evaluation.promotion_decision(
        spark, small, out, min_improvement_pct=required_pct
    ).first()
    assert [
        row["status"] for row in read_csv_records(f"{out}/promotion_metrics")
    ] == statuses
    assert read_json_records(f"{out}/promotion_decision") == [
        {**decision.asDict(), "required_improvement_pct": required_pct},
    ]


def test_retraining_compares_the_saved_candidate_with_the_default_hybrid(
    spark, small, out
):
    result = retraining.weekly_retraining_run(spark, small, out, run_id="w45").first()
    (input_check,) = run_duckdb_query(small, demand_sql.DEMAND_INPUT_CHECK).to_pylist()
    (drift_check,) = run_duckdb_query(
        small, f"FROM ({retraining_sql.RETRAINING_DRIFT_GATE}) WHERE NOT force_tuning"
    ).to_pylist()
    assert all(
        result[name] == input_check[name]
        for name in ("eligible_products", "train_rows", "holdout_rows")
    )
    assert (result.drifted_features, result.tuning_executed) == (
        drift_check["drifted_features"],
        True,
    )

    full_series = read_demand_series(small, date.max)
    train_series = read_demand_series(small)
    evaluated_codes = [
        code
        for code in eligible_products(small)
        if 60 <= len(train_series[code]) <= len(full_series[code]) - 30
    ]
    actuals_df = read_demand(spark, small).where(
        F.col("stock_code").isin(evaluated_codes)
    )
    actuals_df = actuals_df.withColumnRenamed("demand_date", "forecast_date")
    forecasts_by_metric = {
        "production_mae": forecasts.hybrid_forecast(spark, small),
        "candidate_mae": forecasts.forecast_from_saved_models(
            OutputFolder(spark, out).for_run("w45")
        ),
    }
    assert result.evaluated_products == len(evaluated_codes)
    for name, forecast_df in forecasts_by_metric.items():
        joined_pdf = forecast_df.join(
            actuals_df, ["stock_code", "forecast_date"]
        ).toPandas()
        assert result[name] == pytest.approx(
            (joined_pdf.demand - joined_pdf.predicted_demand).abs().mean()
        )


@pytest.mark.parametrize(
    ("history", "forced", "tuned"),
    [
        (STEADY_DEMAND, False, False),
        (STEADY_DEMAND, True, True),
        (SURGING_DEMAND, False, True),
    ],
)
def test_retraining_tunes_only_on_drift_or_when_forced(
    spark, tmp_path, out, history, forced, tuned
):
    data_dir = write_tables(tmp_path, demand_history=history, shop_holidays=[])
    result = retraining.weekly_retraining_run(
        spark, data_dir, out, run_id="w", force_tuning=forced
    ).first()
    assert (
        result.tuning_executed
        == Path(out, "run_w/steps/tuned_settings").exists()
        == tuned
    )
    assert tuned or (result.candidate_mae, result.decision) == (
        result.production_mae,
        "REJECTED_RETAIN_PRODUCTION",
    )


def test_retraining_without_products_retains_production_model(spark, empty):
    assert collect_rows(retraining.weekly_retraining_run(spark, empty)) == [
        (0, 0, 0, 0, False, 0, None, None, None, "REJECTED_RETAIN_PRODUCTION")
    ]


def test_retraining_fails_fast_on_invalid_demand(spark, tmp_path, out):
    invalid_df = create_df(
        spark,
        [(TRAINING_CUTOFF, "A", "", NAN)],
        "demand_date date, stock_code string, description string, demand double",
    )
    invalid_df.write.parquet(
        f"{write_tables(tmp_path, shop_holidays=[])}/demand_history.parquet"
    )
    with pytest.raises(DataQualityError):
        retraining.weekly_retraining_run(spark, str(tmp_path), out, run_id="w")
    assert not Path(out, "run_w/steps").exists() and not Path(out, "run_log").exists()


def test_restarted_retraining_resumes_and_logs_once(spark, awkward, out):
    with stopping_at("steps/evaluation"):
        retraining.weekly_retraining_run(
            spark, awkward, out, run_id="w", force_tuning=True
        )
    mtimes_before = get_file_mtimes(out)

    resumed_rows, rerun_rows = (
        collect_rows(
            retraining.weekly_retraining_run(
                spark, awkward, out, run_id="w", force_tuning=True
            )
        )
        for _ in range(2)
    )

    assert resumed_rows == rerun_rows and any(
        "hybrid_models" in path for path in mtimes_before
    )
    assert mtimes_before.items() < get_file_mtimes(out).items()
    decision_log_df = read_run_log(OutputFolder(spark, out)).where(
        "entry_name = 'param_decision'"
    )
    assert collect_rows(decision_log_df.select("run_id", "text_value")) == [
        ("w", resumed_rows[0][-1])
    ]
    (manifest,) = read_json_records(f"{out}/run_w/model_manifest")
    assert (
        sum(group["products"] for group in manifest["candidate_settings"])
        == resumed_rows[0][0]
    )
    assert (
        read_json_records(f"{out}/run_w/run_summary")[0]["evaluation"]
        == manifest["outcome"]["evaluation"]
    )
    with pytest.raises(ValueError, match="cannot be resumed"):
        retraining.weekly_retraining_run(spark, awkward, out, run_id="w")


def test_run_logging_is_idempotent(spark, awkward, tmp_path, out):
    partial_dir = write_tables(
        tmp_path, forecast_runs=read_table_rows(awkward, "forecast_runs")[:10]
    )
    for data_dir in (partial_dir, awkward, awkward):
        log_df = runs.log_forecast_runs(spark, data_dir, out)

    assert_same_rows(log_df, run_duckdb_query(awkward, LOG_FORECAST_RUNS))
    for experiment in ("Weekly", "", "küche/1", "unknown"):
        assert_same_rows(
            read_run_log(OutputFolder(spark, out), experiment),
            log_df.where(F.col("experiment") == experiment),
        )


def test_run_comparison_filters_by_experiment(spark, awkward):
    all_runs_df = runs.experiment_run_comparison(spark, awkward)
    assert_same_rows(
        runs.experiment_run_comparison(spark, awkward, experiment="Weekly"),
        all_runs_df.where("experiment = 'Weekly'"),
    )
    assert runs.experiment_run_comparison(
        spark, awkward, experiment="unknown"
    ).isEmpty()


def test_manifests_are_nested_and_overwritten_on_rerun(spark, awkward, tiny, out):
    runs.best_run_manifests(spark, awkward, out)
    best_runs = runs.best_run_manifests(spark, tiny, out).collect()

    assert len(read_json_records(f"{out}/best_run_manifests")) == len(best_runs)
    for run in best_runs:
        (manifest,) = read_json_records(
            f"{out}/best_run_manifests/folder={run.folder_name}"
        )
        assert (
            manifest["params"]["model_name"] == run.model_name
            and "holdout_mae" in manifest["metrics"]
        )


def test_long_run_ids_get_separate_folders(spark, tiny, tmp_path, out):
    long_id_rows = [
        ("x" * 300 + run_id, *rest)
        for run_id, *rest in read_table_rows(tiny, "forecast_runs")
    ]
    best_run_count = runs.best_run_manifests(
        spark, write_tables(tmp_path / "data", forecast_runs=long_id_rows), out
    ).count()
    assert (
        len(list(Path(out).glob("best_run_manifests/folder=*"))) == best_run_count > 1
    )
