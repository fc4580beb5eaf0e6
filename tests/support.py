"""Helpers for building test tables and comparing results."""

import csv
import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.settings import MIN_ACTIVE_DAYS, TRAINING_CUTOFF
from tillcast.sources import schemas
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import as_struct

NAN, INF = float("nan"), float("inf")


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    struct = as_struct(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), as_struct(schema))


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table to a single Parquet file with its declared schema and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, schemas.TABLES[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(
            f"{data_dir}/{name}.parquet", columns=as_struct(schemas.TABLES[name]).names
        )
    )


def line(
    invoice="1001",
    stock_code="A1",
    description="MUG",
    quantity=1,
    invoice_date=datetime(2011, 1, 3, 10),
    price=2.5,
    customer_id=17,
    country="Aldermark",
) -> tuple:
    return (
        invoice,
        stock_code,
        description,
        quantity,
        invoice_date,
        price,
        customer_id,
        country,
    )


def make_demand_rows(
    stock_code: str, values: Sequence[int | None], end_date: date = TRAINING_CUTOFF
) -> list[tuple]:
    """Build demand rows for consecutive days ending on ``end_date``, skipping days whose value is None."""
    days = (
        end_date - timedelta(days=len(values) - 1 - index)
        for index in range(len(values))
    )
    return [
        (day, stock_code, f"{stock_code} ITEM", units)
        for day, units in zip(days, values)
        if units is not None
    ]


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in schemas.TABLES:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def read_csv_records(output_dir: str) -> list[dict[str, str]]:
    """Read the records from all CSV part files under ``output_dir``, in file path order."""
    records = []
    for part_file in sorted(Path(output_dir).rglob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def read_json_records(output_dir: str) -> list[dict]:
    part_files = sorted(Path(output_dir).rglob("part-*.json"))
    return [
        json.loads(record)
        for part_file in part_files
        for record in part_file.read_bytes().splitlines()
    ]


def get_file_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time, in nanoseconds, of each file under ``directory``."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_demand_series(
    data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> dict[str, list[tuple[date, int]]]:
    """Return each product's (date, demand) pairs up to and including ``cutoff``, sorted by date."""
    series_by_product = defaultdict(list)
    for day, stock_code, _, units in sorted(
        read_table_rows(data_dir, "demand_history")
    ):
        if day <= cutoff:
            series_by_product[stock_code].append((day, units))
    return dict(series_by_product)


def eligible_products(data_dir: str) -> set[str]:
    series_by_product = read_demand_series(data_dir, date.max)
    return {
        code
        for code, rows in series_by_product.items()
        if sum(units > 0 for _, units in rows) >= MIN_ACTIVE_DAYS
    }


def copy_with_inflated_holdout(data_dir: str, dest_dir: Path) -> str:
    """Copy the demand and holiday tables to ``dest_dir``, multiplying demand after the training cutoff by 50."""
    rows = read_table_rows(data_dir, "demand_history")
    scaled = [
        (day, code, name, units * 50 if day > TRAINING_CUTOFF else units)
        for day, code, name, units in rows
    ]
    return write_tables(
        dest_dir,
        demand_history=scaled[::-1],
        shop_holidays=read_table_rows(data_dir, "shop_holidays"),
    )


def beats_naive_baseline(
    forecast: pd.DataFrame, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> bool:
    """Return whether the forecast has a lower total absolute error than a per-product last-value baseline."""
    actual = {
        (code, day): units
        for day, code, _, units in read_table_rows(data_dir, "demand_history")
    }
    baseline = {
        code: rows[-1][1] for code, rows in read_demand_series(data_dir, cutoff).items()
    }
    eval_rows = [
        row
        for row in forecast.itertuples()
        if (row.stock_code, row.forecast_date) in actual
    ]
    error = sum(
        abs(actual[row.stock_code, row.forecast_date] - row.predicted_demand)
        for row in eval_rows
    )
    return error < sum(
        abs(actual[row.stock_code, row.forecast_date] - baseline[row.stock_code])
        for row in eval_rows
    )


def get_scan_metric(df: DataFrame, metric_name: str) -> int:
    """Execute a query that only scans and filters, and return the named metric from its scan node."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .longMetric(metric_name)
        .value()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Set Spark session config values for the duration of the block and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(
    output: str, methods: Sequence[str] = ("write_table", "write_csv", "write_json")
) -> Iterator[None]:
    """Inject a crash before writing any output whose name contains ``output``, and assert that the block raises."""

    def inject_crash(write_method):
        def wrapper(folder, name, *args, **kwargs):
            if output in name:
                raise SimulatedCrash(f"stopped before {name}")
            return write_method(folder, name, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        for method in methods:
            monkeypatch.setattr(
                OutputFolder, method, inject_crash(getattr(OutputFolder, method))
            )
        with pytest.raises(Exception, match="stopped before"):
            yield
