"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    get_file_mtimes,
    run_duckdb_query,
    stopping_at,
    read_table_rows,
    write_tables,
)
from tillcast.errors import DataQualityError
from tillcast.sources import schemas
from tillcast.streaming import monitoring, monitoring_sql, sales, sales_sql

STREAMS = [
    (
        sales.stream_clean_sales,
        "invoice_lines",
        "streamed_sales/batch_no=2",
        sales_sql.STREAM_CLEAN_SALES,
    ),
    (
        sales.stream_daily_demand,
        "invoice_lines",
        "streamed_demand/batch_no=2",
        sales_sql.STREAM_DAILY_DEMAND,
    ),
    (
        monitoring.stream_weekly_drift,
        "demand_history",
        "weekly_drift",
        monitoring_sql.STREAM_WEEKLY_DRIFT,
    ),
    (
        monitoring.stream_reorder_alerts,
        "stock_counts",
        "alerts/batch_no=2",
        monitoring_sql.STREAM_REORDER_ALERTS,
    ),
]


@pytest.mark.parametrize(
    ("job", "table", "stop", "sql"),
    STREAMS,
    ids=[stream[0].__name__ for stream in STREAMS],
)
def test_stream_matches_batch_with_out_of_order_input_and_restart(
    spark, awkward, tmp_path, out, job, table, stop, sql
):
    static_tables = {
        name: read_table_rows(awkward, name)
        for name in ("service_codes", "holdout_predictions")
    }
    data_dir = write_tables(tmp_path / "data", **static_tables)
    source_dir = Path(data_dir, f"{table}.parquet")
    source_dir.mkdir()
    rows = read_table_rows(awkward, table)
    random.Random(7).shuffle(rows)

    def write_source_files(*parts: int) -> None:
        for part in parts:
            pq.write_table(
                create_arrow_table(rows[part::4], schemas.TABLES[table]),
                source_dir / f"{part}.parquet",
            )

    assert job(spark, data_dir, out).isEmpty()
    write_source_files(0)
    assert_same_rows(job(spark, data_dir, out), run_duckdb_query(data_dir, sql))

    write_source_files(1, 2, 3)
    with stopping_at(stop):
        job(spark, data_dir, out, files_per_batch=1)
    assert_same_rows(
        job(spark, data_dir, out, files_per_batch=1), run_duckdb_query(awkward, sql)
    )

    # Deleting the last commit log entry makes Spark replay a micro-batch whose output is already written.
    mtimes_before = get_file_mtimes(out)
    last_commit = max(Path(out).glob("*_progress/commits/[0-9]*"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()
    assert_same_rows(job(spark, data_dir, out), run_duckdb_query(awkward, sql))
    assert all(
        get_file_mtimes(out)[path] == mtime
        for path, mtime in mtimes_before.items()
        if "batch_no=0" in path
    )


def test_stream_raises_on_missing_input_or_columns(spark, tiny, tmp_path):
    with pytest.raises(FileNotFoundError, match="invoice_lines"):
        sales.stream_clean_sales(spark, str(tmp_path))
    pq.write_table(
        pq.read_table(f"{tiny}/invoice_lines.parquet").drop(["price"]),
        tmp_path / "invoice_lines.parquet",
    )
    with pytest.raises(DataQualityError, match="price"):
        sales.stream_clean_sales(spark, str(tmp_path))
