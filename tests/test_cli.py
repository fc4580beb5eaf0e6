"""Test the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    read_csv_records,
    read_json_records,
    read_table_rows,
    write_tables,
)
from tillcast import cli
from tillcast.catalog import get_all_jobs
from tillcast.plans import baselines
from tillcast.settings import ProductScope, SalesSelection, StockPolicy, TuningSearch


def parse_job_arguments(command: str) -> dict:
    return cli.build_job_kwargs(
        cli.build_parser().parse_args([*command.split(), "--data-dir", "tables"])
    )


def test_every_job_has_a_command_and_is_documented():
    usage = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in get_all_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []


def test_options_are_parsed_to_job_parameter_types():
    retraining_kwargs = parse_job_arguments(
        "weekly_retraining_run --run-id 7 --cutoff 2011-10-05 --force-tuning"
    )
    assert (
        retraining_kwargs["run_id"],
        retraining_kwargs["cutoff"],
        retraining_kwargs["force_tuning"],
    ) == ("7", date(2011, 10, 5), True)
    assert parse_job_arguments("inventory_plan --service-level 0.99")[
        "policy"
    ] == StockPolicy(service_level=0.99)
    assert parse_job_arguments("model_benchmark --top-products 50")[
        "scope"
    ] == ProductScope(top_products=50)
    assert parse_job_arguments("feature_matrix --lags 1 2")["lags"] == [1, 2]
    assert (
        parse_job_arguments("monthly_revenue --countries")["selection"].countries == []
    )
    assert parse_job_arguments("monthly_revenue --countries Spain")[
        "selection"
    ] == SalesSelection(["Spain"], None, None)
    assert parse_job_arguments("tune_forecasters --metric sMAPE --lookback 7")[
        "search"
    ] == TuningSearch("smape", lookback=[7])


def test_rejects_periods_in_holdout_before_reading_data(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "weekly_monitoring_run",
                "--data-dir",
                "no-such-folder",
                "--current-end",
                "2011-11-20",
            ]
        )
    assert "holdout" in capsys.readouterr().err


def test_missing_input_exits_with_error_message(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    with pytest.raises(SystemExit, match="1"):
        cli.main(["clean_sales", "--data-dir", "no-such-folder"])
    assert capsys.readouterr().err.endswith(
        "Input table not found: no-such-folder/invoice_lines.parquet\n"
    )


def test_result_is_printed_or_written_to_parquet(spark, tiny, out, capsys, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    cli.main(["weekday_demand", "--data-dir", tiny])
    assert "Wednesday" in capsys.readouterr().out

    cli.main(
        ["naive_forecasts", "--data-dir", tiny, "--horizon", "3", "--result-dir", out]
    )
    assert_same_rows(
        spark.read.parquet(out), baselines.naive_forecasts(spark, tiny, horizon=3)
    )


def test_pipeline_runs_end_to_end_from_ledger_to_inventory_plan_and_monitoring(
    spark, tiny, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)
    source_tables = {
        name: read_table_rows(tiny, name)
        for name in ("invoice_lines", "service_codes", "shop_holidays")
    }
    data_dir = write_tables(tmp_path / "data", **source_tables)
    upstream_jobs = {
        "demand_history": "prepare_daily_demand",
        "holdout_predictions": "all_model_forecasts",
        "backtest_predictions": "learned_rolling_backtest",
    }

    for table, job in upstream_jobs.items():
        cli.main(
            [job, "--data-dir", data_dir, "--result-dir", f"{data_dir}/{table}.parquet"]
        )
    cli.main(["inventory_plan", "--data-dir", data_dir, "--output-dir", out])
    cli.main(
        [
            "weekly_monitoring_run",
            "--data-dir",
            data_dir,
            "--output-dir",
            out,
            "--run-id",
            "1",
        ]
    )

    products = {row[1] for row in read_table_rows(data_dir, "demand_history")}
    assert {
        row["stock_code"]
        for row in read_csv_records(f"{out}/inventory_recommendations")
    } == products
    (record,) = read_json_records(f"{out}/run_1/governance")
    assert record["performance"]["sample_count"] == 30 * len(products)
