"""Test jobs on small tables against hand-calculated results."""

from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    read_csv_records,
    make_demand_rows,
    line,
    collect_rows,
    write_tables,
)
from tillcast.plans import (
    baselines,
    blends,
    customers,
    demand,
    evaluation,
    inventory,
    monitoring,
    planner,
    runs,
)
from tillcast.settings import TRAINING_CUTOFF

FIRST = date(2011, 11, 10)
SECOND = date(2011, 11, 11)


def november(day: int, hour: int = 12) -> datetime:
    return datetime(2011, 11, day, hour)


def make_backtest_row(
    model: str, stock_code: str, day_offset: int, actual: float | None, predicted: float
) -> tuple:
    return (
        "Window_3",
        date(2011, 10, 11) + timedelta(days=day_offset),
        stock_code,
        model,
        actual,
        predicted,
    )


# A1 sells 2, 0 and 10 units up to the cutoff and then 5 and 0. B2 sells once, on the last day.
LEDGER_ROWS = [
    line("1", "A1", "MUG", 2, november(7), 3.0, 1),
    line(" 1", "a1 ", "MUG", 2, november(7), 3.0, 1),
    line("2", "A1", "CUP", 4, november(9), 1.0, 1),
    line("2", "A1", None, 6, november(9), None, 1),
    line(None, "A1", "MUG", 5, november(10, 23), 2.0, 2),
    line("4", "B2", None, 7, november(11), 1.0, None),
    line("5", "A1", "CUP", None, None, 9.0, 3),
    line("C6", "A1", "MUG", 8, november(12), 1.0, 1),
    line("7", "POST", "POSTAGE", 1, november(12), 5.0, 2),
]

BACKTEST_ROWS = [
    *[make_backtest_row("additive", "A", 0, 10.0, 12.0)] * 2,
    make_backtest_row("additive", "A", 7, 20.0, 14.0),
    make_backtest_row("additive", "B", 6, 10.0, 9.0),
    make_backtest_row("additive", "B", 28, 10.0, 13.0),
    make_backtest_row("additive", "B", 14, None, 5.0),
    make_backtest_row("sequence", "A", 0, 10.0, 16.0),
    make_backtest_row("sequence", "A", 7, 20.0, 16.0),
    make_backtest_row("sequence", "B", 28, 10.0, 23.0),
    make_backtest_row("baseline", "A", 14, 0.0, 1.0),
    make_backtest_row("boosted", "A", 0, 10.0, NAN),
]

HOLDOUT_ROWS = [
    (FIRST, "A", "additive", 10.0, 8.0, -1.0, 12.0),
    (SECOND, "A", "additive", 0.0, -4.0, None, INF),
    (FIRST, "A", "sequence", None, 11.0, None, None),
    (SECOND, "A", "sequence", None, 2.0, None, None),
    (FIRST, "A", "baseline", 10.0, 16.0, None, None),
    (FIRST, "A", "boosted", None, 99.0, None, None),
    (FIRST, "A", "production", None, 8.0, None, None),
    (SECOND, "A", "production", None, 12.0, None, None),
    (FIRST, "B", "production", None, 1.0, None, None),
    (FIRST, "C", "production", None, -5.0, None, None),
]

STOCK_COUNT_ROWS = [
    (1, "A", november(1), 500),
    (3, "A", november(2), 70),
    (2, "A", november(2), 90),
    (4, "A", november(3), None),
]
STOCK_COUNT_ROWS += [(5, "B", november(1), 9), (6, "UNPLANNED", november(1), 0)]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        invoice_lines=LEDGER_ROWS,
        service_codes=[("POST",)],
        demand_history=make_demand_rows("A", [9, 7, None, 3, 50], FIRST)
        + make_demand_rows("B", [4]),
        backtest_predictions=BACKTEST_ROWS,
        holdout_predictions=HOLDOUT_ROWS,
        stock_counts=STOCK_COUNT_ROWS,
    )


def test_invoices_to_leaderboard_writes_metrics_and_predictions(spark, shop, out):
    leaderboard_df = baselines.invoices_to_leaderboard(
        spark, shop, out, min_active_days=2
    )

    # The naive forecast is 10 and every moving average is 4; the actuals are 5 and 0.
    naive_metrics = (1, 7.5, sqrt(62.5), 100, 100 * (2 / 3 + 2) / 2)
    ma_metrics = (1, 2.5, sqrt(8.5), 20, 100 * (2 / 9 + 2) / 2)
    expected = {
        "ma_14": ma_metrics,
        "ma_28": ma_metrics,
        "ma_7": ma_metrics,
        "naive": naive_metrics,
    }
    assert {row[0]: row[1:] for row in collect_rows(leaderboard_df)} == {
        name: pytest.approx(row) for name, row in expected.items()
    }
    csv_rows = [
        (row["model_name"], float(row["mae"]))
        for row in read_csv_records(f"{out}/baseline_leaderboard")
    ]
    assert csv_rows == [(name, row[1]) for name, row in expected.items()]
    forecasts = {name: 10.0 if name == "naive" else 4.0 for name in expected}
    expected_rows = [
        ("A1", name, *actual, units)
        for name, units in forecasts.items()
        for actual in ((FIRST, 5.0), (SECOND, 0.0))
    ]
    assert_same_rows(spark.read.parquet(f"{out}/baseline_predictions"), expected_rows)


def test_recency_counts_elapsed_days_from_latest_sale_including_guests(spark, shop):
    expected = [(1, 3, 2, 10.0, 5.0, 1), (2, 1, 0, 10.0, 0.0, 0)]
    assert_same_rows(customers.customer_rfm(spark, shop, churn_after_days=2), expected)


def test_product_eligibility(spark, shop):
    expected = [
        ("A1", "CUP", date(2011, 11, 7), FIRST, 3, 17, 4, True),
        ("B2", "UNKNOWN PRODUCT", SECOND, SECOND, 1, 7, 1, False),
    ]
    assert_same_rows(
        demand.product_eligibility(spark, shop, min_active_days=3), expected
    )


def test_requested_series_span_global_date_range(spark, shop):
    days = [date(2011, 11, day) for day in range(7, 12)]
    expected = [
        ("A1", day, "CUP", *rest)
        for day, *rest in zip(days, [2, 0, 10, 5, 0], [2.0, 1.0, 4.0, 5.0, 5.0])
    ]
    expected += [("X", day, "UNKNOWN PRODUCT", 0, 0.0) for day in days]
    assert_same_rows(
        demand.product_series(spark, shop, stock_codes=[" a1", "x"], trend_days=3),
        expected,
    )


def test_chronological_split_counts_rows_not_days(spark, shop):
    splits_df = demand.chronological_split(spark, shop, validation_rows=2).select(
        "demand", "split_name"
    )
    assert dict(collect_rows(splits_df)) == {
        9: "train",
        7: "validation",
        3: "validation",
        50: "holdout",
        4: "too_short",
    }


def test_linear_trend_handles_missing_days_and_clips_at_zero(spark, shop):
    expected = [("A", FIRST, -2.0, 9.0, 1.0), ("A", SECOND, -2.0, 9.0, 0.0)]
    expected += [("B", day, 0.0, 4.0, 4.0) for day in (FIRST, SECOND)]
    assert_same_rows(baselines.linear_trend_forecast(spark, shop, horizon=2), expected)


def test_model_leaderboard_ranks_stored_predictions(spark, shop):
    assert {
        row[0]: row[1:]
        for row in collect_rows(evaluation.model_leaderboard(spark, shop))
    } == {
        "additive": pytest.approx(
            (1, 1, 3, sqrt(10), 20, 100 * (4 / 18 + 2) / 2, True, 50)
        ),
        "baseline": pytest.approx((2, 1, 6, 6, 60, 100 * 12 / 26, False, 0)),
    }


def test_errors_cancel_within_a_week_but_not_between_weeks(spark, shop):
    weekly_df = evaluation.weekly_portfolio_error(spark, shop).drop(
        "window_name", "end_date"
    )
    expected = [
        ("additive", 1, date(2011, 10, 11), 20.0, 21.0, 5.0, 17.5),
        ("additive", 2, date(2011, 10, 18), 20.0, 14.0, 30.0, 17.5),
        ("sequence", 1, date(2011, 10, 11), 10.0, 16.0, 60.0, 40.0),
        ("sequence", 2, date(2011, 10, 18), 20.0, 16.0, 20.0, 40.0),
        ("baseline", 3, date(2011, 10, 25), 0.0, 1.0, None, 0.0),
    ]
    assert_same_rows(weekly_df, expected)


def test_blend_performance_review(spark, shop):
    # The blend predicts 14, 15 and 18 for actuals of 10, 20 and 10. The last row falls after the four full weeks.
    expected = (3, 17 / 3, 17.5, 17.5, 100 / 30, (40 + 25) / 2, "PERFORMANCE_DEGRADED")
    assert_same_rows(evaluation.blend_performance_review(spark, shop), [expected])


def test_inverse_error_weights_and_weighted_ensemble(spark, shop):
    expected_weights = [("additive", 2, 3.0, 0.25), ("baseline", 1, 1.0, 0.75)]
    assert_same_rows(blends.inverse_error_weights(spark, shop), expected_weights)
    expected = [
        ("A", FIRST, 2, 8.0, None, 16.0, 14.0),
        ("A", SECOND, 1, -4.0, None, None, 0.0),
    ]
    assert_same_rows(blends.weighted_ensemble_forecast(spark, shop), expected)


def test_equal_blend_is_clipped_only_after_blending(spark, shop):
    expected = [("A", FIRST, 9.5, 0.0, 12.0), ("A", SECOND, 0.0, None, None)]
    assert_same_rows(blends.two_model_blend(spark, shop), expected)


def test_reorder_decisions_use_latest_valid_stock_count(spark, shop):
    # A has a mean of 10 and a standard deviation of 2, so its safety stock is 1.645 * 2 * sqrt(7) = 8.7.
    expected = [
        ("A", 9, 79, 219, 70, november(2), "REORDER", 149, 0),
        ("B", 0, 7, 21, 9, november(1), "HEALTHY", 0, 2),
        ("C", 0, 0, 0, None, None, "NO_COUNT", None, None),
    ]
    assert_same_rows(inventory.reorder_decisions(spark, shop), expected)


def test_stock_levels_by_horizon(spark, shop):
    levels_df = planner.horizon_stock_levels(spark, shop, horizons=[1, 2])
    actual_df = levels_df.filter("model_name = 'production' AND stock_code = 'A'").drop(
        "model_name", "stock_code"
    )
    # The standard deviation defaults to 1 for one day and is sqrt(8) for two. The historical mean is 19 / 3.
    expected = [
        (1, 5, 61, 173, 24 / 19, 1 / 8, "MEDIUM"),
        (2, 13, 83, 223, 30 / 19, sqrt(8) / 10, "HIGH"),
    ]
    assert sorted(collect_rows(actual_df)) == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]


def test_lags_before_series_start_count_as_missing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, demand_history=make_demand_rows("A", [1] * 10, date(2011, 8, 17))
    )
    counts_df = monitoring.feature_completeness(spark, data_dir).filter(
        "feature_name IN ('lag_1', 'lag_7')"
    )
    expected = [
        ("reference", "lag_1", 4, 1, 0, 0.25),
        ("reference", "lag_7", 4, 4, 0, 1.0),
    ]
    expected += [("current", "lag_1", 6, 0, 0, 0.0), ("current", "lag_7", 6, 3, 0, 0.5)]
    assert_same_rows(counts_df, expected)


def test_run_log_overview(spark, tmp_path):
    array_fields = (
        [("depth", "3")],
        [("MAE", 4.0)],
        [("mae", 9.0), ("MAE", 5.0), ("rmse", NAN)],
        None,
    )
    run = (
        "r1",
        "weekly",
        november(1),
        False,
        None,
        "hybrid",
        30,
        30,
        TRAINING_CUTOFF,
        *array_fields,
    )
    overview_df = runs.run_log_overview(
        spark, write_tables(tmp_path, forecast_runs=[run])
    )
    actual_df = overview_df.select(
        "run_name", "model_name", "val_mae", "mae", "rmse", "tag_count", "metric_count"
    )
    assert collect_rows(actual_df) == [("hybrid_h30", "hybrid", 4.0, 5.0, None, 1, 3)]
