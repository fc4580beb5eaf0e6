"""Tests for building, validating, splitting and upserting daily demand."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    read_csv_records,
    make_demand_rows,
    get_file_mtimes,
    create_df,
    read_json_records,
    line,
    run_duckdb_query,
    collect_rows,
    stopping_at,
    read_table_rows,
    write_tables,
)
from tillcast.errors import DataQualityError
from tillcast.operators import splits, validation
from tillcast.plans import demand, demand_sql, features
from tillcast.settings import TRAINING_CUTOFF

DOUBLE_DEMAND_SCHEMA = (
    "demand_date date, stock_code string, description string, demand double"
)


def test_days_without_sales_are_zero_filled(spark, tmp_path, out):
    lines = [
        line(quantity=4, invoice_date=datetime(2011, 1, 1, 9)),
        line(quantity=6, invoice_date=datetime(2011, 1, 1, 23, 59)),
        line(quantity=20, invoice_date=datetime(2011, 1, 3)),
        line(
            stock_code="007",
            description=None,
            quantity=99,
            invoice_date=datetime(2011, 1, 4),
        ),
    ]
    data_dir = write_tables(tmp_path, invoice_lines=lines, service_codes=[])
    with stopping_at("product_eligibility"):
        demand.prepare_daily_demand(spark, data_dir, out)

    demand_df = demand.prepare_daily_demand(spark, data_dir, out, min_active_days=2)

    assert [
        row.demand for row in demand_df.orderBy("stock_code", "demand_date").collect()
    ] == [0, 0, 0, 99, 10, 0, 20, 0]
    eligibility = [
        (row["stock_code"], row["eligible"])
        for row in read_csv_records(f"{out}/product_eligibility")
    ]
    assert eligibility == [("A1", "true"), ("007", "false")]
    assert [
        audit["final_rows"] for audit in read_json_records(f"{out}/cleaning_audit")
    ] == [4]


def test_duplicate_and_incomplete_lines_add_no_demand(spark, tmp_path):
    first_day = date(2011, 1, 3)
    second_day = date(2011, 1, 4)
    lines = [
        line(invoice=None, description=None, quantity=4),
        line(description="CUP", invoice_date=None),
        line(stock_code=None, invoice_date=datetime(2011, 1, 9)),
        line(stock_code="B2", invoice_date=None),
        line(
            stock_code=" ",
            description=None,
            quantity=None,
            invoice_date=datetime(2011, 1, 4),
        ),
        (None,) * 8,
    ]
    demand_df = demand.prepare_daily_demand(
        spark, write_tables(tmp_path, invoice_lines=lines * 2, service_codes=[])
    )
    blank_code_rows = [
        (day, "", "UNKNOWN PRODUCT", 0) for day in (first_day, second_day)
    ]
    assert_same_rows(
        demand_df,
        [(first_day, "A1", "CUP", 4), (second_day, "A1", "CUP", 0), *blank_code_rows],
    )


def test_date_range_can_be_truncated_and_extended(spark, tmp_path):
    lines = [line(quantity=day, invoice_date=datetime(2011, 1, day)) for day in (1, 3)]
    data_dir = write_tables(tmp_path, invoice_lines=lines, service_codes=[])
    demand_df = demand.prepare_daily_demand(
        spark, data_dir, first_day=date(2011, 1, 2), last_day=date(2011, 1, 4)
    )
    assert sorted((row.demand_date.day, row.demand) for row in demand_df.collect()) == [
        (2, 0),
        (3, 3),
        (4, 0),
    ]


@pytest.mark.parametrize(
    ("row", "fault"),
    [
        ((None, "A", "", 1.0), "null_dates=1"),
        ((TRAINING_CUTOFF, None, "", 1.0), "null_products=1"),
        ((TRAINING_CUTOFF, "B", "", NAN), "null_demand=1"),
        ((TRAINING_CUTOFF, "B", "", -1.0), "negative_demand=1"),
        ((TRAINING_CUTOFF, "A", "", 9.0), "duplicate_keys=1"),
    ],
)
def test_invalid_demand_raises_with_failed_check_name(spark, row, fault):
    valid_rows = make_demand_rows("A", [1] * 200)
    validation.require_sound_demand(create_df(spark, valid_rows, DOUBLE_DEMAND_SCHEMA))
    with pytest.raises(DataQualityError, match=f": {fault}$"):
        validation.require_sound_demand(
            create_df(spark, [*valid_rows, row], DOUBLE_DEMAND_SCHEMA)
        )


@pytest.mark.parametrize("units", [None, NAN, INF])
def test_input_check_fails_on_null_or_non_finite_demand(spark, tmp_path, units):
    create_df(
        spark, [(TRAINING_CUTOFF, "A", "", units)], DOUBLE_DEMAND_SCHEMA
    ).write.parquet(f"{tmp_path}/demand_history.parquet")
    with pytest.raises(DataQualityError, match="1 rows"):
        demand.demand_input_check(spark, str(tmp_path))


def test_overlapping_splits_fail_the_query(spark):
    rows = [
        ("A", date(2011, 1, day), name)
        for day, name in enumerate(["train", "validation", "train"], 1)
    ]
    with pytest.raises(PySparkException, match="overlap in time for product A"):
        splits.assert_split_order(
            create_df(
                spark, rows, "stock_code string, demand_date date, split_name string"
            )
        ).collect()


def test_audit_checks_null_threshold_and_missing_columns(spark):
    reference_df, with_nulls_df = (
        create_df(spark, [(1, "a"), (2, text)], "n int, text string")
        for text in ("", None)
    )
    statuses = [
        validation.audit_against_reference(
            reference_df, with_nulls_df, max_null_share=threshold
        )
        .first()
        .status
        for threshold in (0.2, 0.25)
    ]
    assert statuses == ["WARNING", "PASS"]
    assert (
        validation.audit_against_reference(reference_df, reference_df, ["n", "gone"])
        .first()
        .missing_columns
        == "gone"
    )


def test_upload_merge_is_order_independent_and_resumable(spark, awkward, tmp_path, out):
    history = read_table_rows(awkward, "demand_history")
    uploads = read_table_rows(awkward, "demand_uploads")
    late_dir = write_tables(
        tmp_path / "late",
        demand_history=history,
        demand_uploads=[r for r in uploads if r[0] > 12],
    )
    early_dir = write_tables(
        tmp_path / "early",
        demand_history=history,
        demand_uploads=[r for r in uploads if r[0] <= 12],
    )
    demand.demand_upload_merge(spark, late_dir, out)
    with stopping_at("restated_demand"):
        demand.demand_upload_merge(spark, early_dir, out)

    for _ in range(2):
        assert_same_rows(
            demand.demand_upload_merge(spark, early_dir, out),
            run_duckdb_query(awkward, demand_sql.DEMAND_UPLOAD_MERGE),
        )


def test_rerun_merges_appended_history_and_modified_uploads(spark, tmp_path, out):
    days = [date(2011, 3, day) for day in range(1, 11)]

    def run_merge(history_days: int, uploads: list[tuple]):
        history = make_demand_rows("A", [1] * history_days, days[history_days - 1])
        data_dir = write_tables(
            tmp_path / "data", demand_history=history, demand_uploads=uploads
        )
        return demand.demand_upload_merge(spark, data_dir, out)

    def make_unchanged_rows(dates: list[date]) -> list[tuple]:
        return [("A", day, 1.0, None, "kept") for day in dates]

    uploads = [(7, days[9], "A", 9.0), (7, days[0], "B", 4.0)]
    new_product = ("B", days[0], 4.0, 7, "inserted")
    assert_same_rows(
        run_merge(5, uploads),
        [
            *make_unchanged_rows(days[:5]),
            ("A", days[9], 9.0, 7, "inserted"),
            new_product,
        ],
    )
    assert_same_rows(
        run_merge(10, uploads),
        [
            *make_unchanged_rows(days[:9]),
            ("A", days[9], 9.0, 7, "updated"),
            new_product,
        ],
    )

    mtimes_before = get_file_mtimes(out)
    run_merge(10, uploads[::-1])
    assert get_file_mtimes(out) == mtimes_before
    assert_same_rows(
        run_merge(10, [*uploads, (7, days[1], "A", -1.0)]), make_unchanged_rows(days)
    )


def test_rejected_upload_is_quarantined_in_full_with_failed_checks(
    spark, tmp_path, out
):
    uploads = [(1, TRAINING_CUTOFF, "A", 5.0)] * 2 + [
        (1, TRAINING_CUTOFF, "B", -1.0),
        (2, TRAINING_CUTOFF, "C", 1.0),
    ]
    demand.demand_upload_merge(
        spark, write_tables(tmp_path, demand_history=[], demand_uploads=uploads), out
    )
    failed_checks = ["negative_demand", "duplicate_keys"]
    rejected_df = spark.read.parquet(f"{out}/rejected_uploads/batch_no=0/new").select(
        "stock_code", "copies", "faults"
    )
    assert sorted(collect_rows(rejected_df)) == [
        ("A", 2, failed_checks),
        ("B", 1, failed_checks),
    ]


def test_features_do_not_leak_from_current_day_future_days_or_other_products(
    spark, tmp_path
):
    values = [(7 * day) % 31 for day in range(60)]
    first_changed_date = TRAINING_CUTOFF - timedelta(days=9)
    histories = (
        make_demand_rows("A", values),
        make_demand_rows("A", values[:50] + [999] * 10)
        + make_demand_rows("B", [5] * 60),
    )
    before_df, after_df = (
        features.feature_matrix(
            spark, write_tables(tmp_path / str(index), demand_history=rows)
        )
        .filter(f"stock_code = 'A' AND demand_date <= '{first_changed_date}'")
        .drop("demand")
        for index, rows in enumerate(histories)
    )
    assert before_df.count() == 23
    assert_same_rows(after_df, before_df)


def test_lags_and_windows_are_configurable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        demand_history=make_demand_rows(
            "A", [10**15 + units for units in (1, 2, 3, 0)]
        ),
    )
    last_row = (
        features.lag_rolling_features(spark, data_dir, lags=[2, 9], windows=[3, 1])
        .filter("trend_index = 3")
        .first()
    )
    assert (last_row.lag_2, last_row.lag_9, last_row.rolling_mean_1) == (
        10**15 + 2,
        None,
        10**15 + 3,
    )
    assert (
        last_row.rolling_mean_3,
        last_row.rolling_std_3,
        last_row.rolling_std_1,
    ) == (10**15 + 2, 1, 0)
    with pytest.raises(ValueError, match="own day"):
        features.lag_rolling_features(spark, data_dir, lags=[0])
