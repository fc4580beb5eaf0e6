"""Tests for ingestion, cleaning and late-delivery upserts: persisted outputs, idempotency and restart recovery."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    get_file_mtimes,
    create_df,
    read_json_records,
    line,
    run_duckdb_query,
    collect_rows,
    get_scan_metric,
    settings,
    stopping_at,
    read_table_rows,
    write_tables,
)
from tillcast.errors import DataQualityError
from tillcast.plans import demand, ledger, ledger_sql
from tillcast.plans.inputs import read_selected_sales
from tillcast.settings import SalesSelection
from tillcast.sources.incremental import AppliedParts
from tillcast.sources.outputs import OutputFolder


def test_audit_counts_each_removed_row_under_first_matching_rule(spark, tmp_path, out):
    lines = [
        line(),
        line(invoice=" 1001\t", stock_code="a1"),
        line(invoice="c1002", quantity=-2, price=0.0, stock_code="POST"),
        line(quantity=0, price=0.0),
        line(price=-1.0, stock_code="POST"),
        line(stock_code="post "),
        line(invoice="1003", customer_id=None, description=None),
        line(invoice=None, quantity=None, price=None),
    ]
    data_dir = write_tables(tmp_path, invoice_lines=lines, service_codes=[("POST",)])

    ledger.clean_sales(spark, data_dir, out)
    sales_df = ledger.clean_sales(spark, data_dir, out)

    assert_same_rows(
        sales_df.select("invoice", "description", "revenue"),
        [("1001", "MUG", 2.5), ("1003", "MUG", 2.5), (None, "MUG", None)],
    )
    removed_counts = {
        f"{rule}_removed": 1
        for rule in (
            "duplicates",
            "cancellations",
            "quantity",
            "price",
            "service_codes",
        )
    }
    retained_stats = {
        "final_rows": 3,
        "descriptions_filled": 1,
        "guest_rows": 1,
        "null_id_rows": 1,
        "retention_pct": 37.5,
    }
    assert read_json_records(f"{out}/cleaning_audit") == [
        {"initial_rows": 8, **removed_counts, **retained_stats}
    ]


def test_duplicates_created_by_filling_descriptions_are_retained(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, invoice_lines=[line(), line(description=None)], service_codes=[]
    )
    assert collect_rows(ledger.clean_sales(spark, data_dir)) == [(*line(), 2.5)] * 2


def test_date_filter_on_stored_sales_prunes_month_partitions(
    spark, awkward, tmp_path, out
):
    ledger.clean_sales(spark, awkward, out)
    (tmp_path / "clean_sales.parquet").symlink_to(f"{out}/clean_sales")
    selection = SalesSelection(first_day=date(2011, 9, 2), last_day=date(2011, 9, 14))
    stored_df = read_selected_sales(spark, str(tmp_path), selection)

    assert_same_rows(
        stored_df.drop("description"),
        read_selected_sales(spark, awkward, selection).drop("description"),
    )
    assert (
        get_scan_metric(stored_df, "numPartitions")
        == 1
        < len(list(Path(out).glob("clean_sales/sale_month=*")))
    )


@pytest.mark.parametrize("job", [ledger.clean_sales, demand.prepare_daily_demand])
def test_stored_audit_matches_reference_query(spark, awkward, out, job):
    job(spark, awkward, out)
    (expected,) = run_duckdb_query(awkward, ledger_sql.CLEANING_AUDIT).to_pylist()
    assert read_json_records(f"{out}/cleaning_audit") == [pytest.approx(expected)]


@pytest.mark.parametrize(("copies", "kept", "retention"), [(0, 0, None), (4, 1, 25.0)])
def test_audit_handles_empty_ledger_and_duplicate_all_null_rows(
    spark, tmp_path, out, copies, kept, retention
):
    data_dir = write_tables(
        tmp_path, invoice_lines=[(None,) * 8] * copies, service_codes=[("POST",)]
    )
    assert ledger.clean_sales(spark, data_dir, out).count() == kept
    (audit,) = read_json_records(f"{out}/cleaning_audit")
    actual = [
        audit[name]
        for name in (
            "initial_rows",
            "duplicates_removed",
            "null_id_rows",
            "retention_pct",
        )
    ]
    assert actual == [copies, copies - kept, kept, retention]


def test_loosely_typed_ledger_is_cast_to_declared_schema(spark, tmp_path):
    source_schema = (
        "invoice bigint, stock_code int, description string, quantity int, "
        "invoice_date string, price string, customer_id double, country string"
    )
    rows = [
        (1001, 85, "MUG", 2, "2011-01-03 10:00:00", "2.5", 17.0, "X"),
        (1002, 85, "MUG", 1, "soon", "", NAN, "X"),
    ]
    create_df(spark, rows, source_schema).write.parquet(
        f"{write_tables(tmp_path, service_codes=[])}/invoice_lines.parquet"
    )
    assert sorted(collect_rows(ledger.clean_sales(spark, str(tmp_path)))) == [
        ("1001", "85", "MUG", 2, datetime(2011, 1, 3, 10), 2.5, 17, "X", 5.0),
        ("1002", "85", "MUG", 1, None, None, None, "X", None),
    ]


def test_errors_identify_missing_input_and_missing_columns(spark, tmp_path, tiny):
    with pytest.raises(FileNotFoundError, match="invoice_lines"):
        ledger.clean_sales(spark, str(tmp_path))
    pq.write_table(
        pq.read_table(f"{tiny}/invoice_lines.parquet").drop(["price"]),
        tmp_path / "invoice_lines.parquet",
    )
    with pytest.raises(DataQualityError, match="price"):
        ledger.clean_sales(spark, str(tmp_path))


def test_ingest_quarantines_malformed_lines_once(spark, tmp_path, out):
    # Synthetic export lines; the last two are intentionally malformed.
    csv_lines = [
        "header",
        '007,A1,"POT, 9""",six,2011-03-04 09:05:00,1.5,12.0,',
        "007,A1,PO",
        '1,A1,9" POT,1,,,,',
    ]
    data_dir = write_tables(
        tmp_path,
        invoice_exports=[(n, "a.csv", n, text) for n, text in enumerate(csv_lines, 1)],
    )

    for _ in range(2):
        ledger.ingest_invoice_exports(spark, data_dir, out)

    assert collect_rows(spark.read.parquet(f"{out}/export_sales")) == [
        (
            2,
            "a.csv",
            "007",
            "A1",
            'POT, 9"',
            None,
            datetime(2011, 3, 4, 9, 5),
            1.5,
            12,
            None,
        )
    ]
    assert_same_rows(
        spark.read.parquet(f"{out}/export_quarantine"),
        [(n, "a.csv", n, csv_lines[n - 1]) for n in (3, 4)],
    )


def test_csv_line_numbers_are_preserved_across_input_splits(spark, tmp_path, out):
    # Synthetic exports; every seventh line is intentionally truncated.
    csv_lines = [
        f"{n:04},A1" if n % 7 == 0 else f"{n:04},A1,MUG,1,2011-03-04 09:05:00,1.5,,"
        for n in range(2, 300)
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for year, line_ending in ((2010, "\n"), (2011, "\r\n")):
        (input_dir / f"{year}.csv").write_bytes(
            line_ending.join(["header", *csv_lines]).encode()
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        ingested_df = ledger.ingest_invoice_exports(
            spark, "no-such-folder", out, csv_files=str(input_dir)
        )

    assert (
        ingested_df.select("line_id").distinct().count()
        == ingested_df.count()
        == 2 * len(csv_lines)
    )
    quarantine_df = spark.read.parquet(f"{out}/export_quarantine").select(
        "line_no", "line_text"
    )
    assert_same_rows(quarantine_df, [(n, f"{n:04},A1") for n in range(7, 300, 7)] * 2)


def test_incremental_upserts_match_full_rebuild(spark, awkward, out):
    for delivery in (1, 5, None):
        totals_df = ledger.late_delivery_upsert(
            spark, awkward, out, through_delivery=delivery
        )
    assert_same_rows(
        totals_df, run_duckdb_query(awkward, ledger_sql.LATE_DELIVERY_UPSERT)
    )
    applied_parts = AppliedParts.at(OutputFolder(spark, out), "applied_deliveries")
    assert [
        applied_parts.read(before_batch).filter("part LIKE 'delivery %'").count()
        for before_batch in (1, 2, 3)
    ] == [1, 3, 4]

    mtimes_before = get_file_mtimes(out)
    ledger.late_delivery_upsert(spark, awkward, out)
    assert get_file_mtimes(out) == mtimes_before


@pytest.mark.parametrize(
    "output",
    [
        "daily_totals/batch_no=0",
        "daily_totals/batch_no=1",
        "applied_deliveries/batch_no=1",
    ],
)
def test_restart_does_not_double_count_deliveries(spark, awkward, out, output):
    with stopping_at(output):
        for delivery in (1, 2):
            ledger.late_delivery_upsert(spark, awkward, out, through_delivery=delivery)
    assert_same_rows(
        ledger.late_delivery_upsert(spark, awkward, out),
        run_duckdb_query(awkward, ledger_sql.LATE_DELIVERY_UPSERT),
    )


def test_delivery_resent_with_new_id_is_deduplicated(spark, tmp_path, tiny, out):
    tables = {
        name: read_table_rows(tiny, name)
        for name in ("invoice_lines", "invoice_deliveries", "service_codes")
    }
    original_rows = collect_rows(ledger.late_delivery_upsert(spark, tiny, out))
    tables["invoice_deliveries"] += [
        (99, *row[1:]) for row in tables["invoice_deliveries"]
    ]
    assert_same_rows(
        ledger.late_delivery_upsert(
            spark, write_tables(tmp_path / "resent", **tables), out
        ),
        original_rows,
    )


def test_upsert_handles_deliveries_out_of_order_and_removed_from_input(
    spark, tmp_path, awkward, out
):
    tables = {
        name: read_table_rows(awkward, name)
        for name in ("invoice_lines", "service_codes")
    }
    for delivery_ids in ((40, 2), (1, 5)):
        delivery_rows = [
            row
            for row in read_table_rows(awkward, "invoice_deliveries")
            if row[0] in delivery_ids
        ]
        data_dir = write_tables(
            tmp_path / str(delivery_ids[0]), invoice_deliveries=delivery_rows, **tables
        )
        totals_df = ledger.late_delivery_upsert(spark, data_dir, out)
    assert_same_rows(
        totals_df, run_duckdb_query(awkward, ledger_sql.LATE_DELIVERY_UPSERT)
    )


def test_upsert_counts_lines_appended_to_applied_delivery_or_ledger(
    spark, tmp_path, out
):
    input_dir = tmp_path / "data"
    day = date(2011, 1, 3)
    initial_row = (1, *line("1002", quantity=10))
    appended_row = (1, *line("1003", quantity=100))
    data_dir = write_tables(
        input_dir,
        invoice_lines=[line()],
        invoice_deliveries=[initial_row],
        service_codes=[],
    )
    assert collect_rows(ledger.late_delivery_upsert(spark, data_dir, out)) == [
        ("A1", day, 11, 2, 10, 1)
    ]

    write_tables(input_dir, invoice_deliveries=[initial_row, appended_row])
    assert collect_rows(ledger.late_delivery_upsert(spark, data_dir, out)) == [
        ("A1", day, 111, 3, 110, 1)
    ]

    write_tables(
        input_dir, invoice_lines=[line(), initial_row[1:], line("1004", quantity=1000)]
    )
    assert collect_rows(ledger.late_delivery_upsert(spark, data_dir, out)) == [
        ("A1", day, 1111, 4, 100, 1)
    ]
