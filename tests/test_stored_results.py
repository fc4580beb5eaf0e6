"""Tests for reading stored job outputs: the product catalogue, inventory plans, and weekly run history."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    line,
    run_duckdb_query,
    collect_rows,
    get_scan_metric,
    settings,
    read_table_rows,
    write_tables,
)
from tillcast.plans import (
    demand,
    demand_sql,
    forecasts,
    histories,
    inventory,
    monitoring,
    monitoring_sql,
    retraining,
)
from tillcast.settings import TRAINING_CUTOFF
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.run_log import read_run_log


@pytest.mark.parametrize(
    "read",
    [
        demand.read_catalogue,
        demand.look_up_products,
        inventory.read_inventory_report,
        histories.read_monitoring_history,
        histories.read_retraining_history,
    ],
)
def test_missing_output_loads_as_empty_table(spark, out, read):
    assert collect_rows(read(spark, out)) == [] and not Path(out).exists()


def test_catalogue_round_trips_and_lookup_matches_exact_codes(spark, tmp_path, out):
    descriptions = {"007": ' "Big", blue\r\nküche ', "7": "", "70": "OTHER"}
    lines = [
        line(stock_code=code, description=description)
        for code, description in descriptions.items()
    ]
    demand.prepare_daily_demand(
        spark,
        write_tables(tmp_path / "data", invoice_lines=lines, service_codes=[]),
        out,
    )

    assert (
        dict(
            collect_rows(
                demand.read_catalogue(spark, out).select("stock_code", "description")
            )
        )
        == descriptions
    )
    day = date(2011, 1, 3)
    matched_df = demand.look_up_products(spark, out, ["007", "007", "07"])
    assert_same_rows(
        matched_df, [("007", day, 1, descriptions["007"], day, day, 1, 1, False)]
    )


def test_product_lookup_skips_most_stored_rows(spark, small, out):
    total_rows = demand.prepare_daily_demand(spark, small, out).count()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            0
            < get_scan_metric(
                demand.look_up_products(spark, out, ["0000417A"]), "numOutputRows"
            )
            < total_rows / 4
        )


def test_end_to_end_inventory_plan_matches_chained_jobs(spark, small, tmp_path, out):
    plan_pdf = (
        inventory.invoices_to_inventory_plan(spark, small, out)
        .toPandas()
        .set_index("stock_code")
        .sort_index()
    )
    daily_rows = collect_rows(run_duckdb_query(small, demand_sql.PREPARE_DAILY_DEMAND))
    staging_dir = write_tables(
        tmp_path / "data",
        demand_history=daily_rows,
        shop_holidays=read_table_rows(small, "shop_holidays"),
    )
    forecasts.all_model_forecasts(spark, staging_dir).write.parquet(
        f"{staging_dir}/holdout_predictions.parquet"
    )
    catalogue_pdf = run_duckdb_query(small, demand_sql.PRODUCT_ELIGIBILITY).to_pandas()

    assert list(plan_pdf.index) == sorted(
        catalogue_pdf.stock_code[catalogue_pdf.eligible]
    )
    for job in (inventory.inventory_plan, inventory.stockout_risk):
        standalone_pdf = (
            job(spark, staging_dir)
            .toPandas()
            .set_index("stock_code")
            .loc[plan_pdf.index]
        )
        common_columns = plan_pdf.columns.intersection(standalone_pdf.columns)
        assert_same_rows(
            plan_pdf[common_columns].itertuples(),
            standalone_pdf[common_columns].itertuples(),
        )
    assert (plan_pdf.holdout_rmse < plan_pdf.naive_rmse).mean() > 0.5
    assert spark.read.parquet(f"{out}/unplanned_products").count() == len(
        catalogue_pdf
    ) - len(plan_pdf)


def test_rerun_with_new_invoices_overwrites_inventory_plan(spark, tmp_path, out):
    def run_inventory_plan(days_after_cutoff: int) -> list[tuple]:
        noon = datetime.combine(TRAINING_CUTOFF, datetime.min.time()) + timedelta(
            hours=12
        )
        days = range(-199, days_after_cutoff + 1)
        lines = [
            line(quantity=4 if day <= 0 else 7, invoice_date=noon + timedelta(days=day))
            for day in days
        ]
        lines += [
            line(stock_code="NEW", invoice_date=noon + timedelta(days=day))
            for day in days[60:]
        ]
        data_dir = write_tables(
            tmp_path / "data", invoice_lines=lines, service_codes=[], shop_holidays=[]
        )
        return sorted(
            collect_rows(inventory.invoices_to_inventory_plan(spark, data_dir, out))
        )

    constant_demand_plan = ("A1", "MUG", 4, 120, 4, 0, 0, 28, 84, "LOW")
    assert run_inventory_plan(0) == [
        pytest.approx((*constant_demand_plan, None, None), abs=1e-6)
    ]
    updated_rows = run_inventory_plan(20)
    assert (
        updated_rows[0] == pytest.approx((*constant_demand_plan, 3, 3), abs=1e-6)
        and updated_rows[1][0] == "NEW"
    )
    assert sorted(
        collect_rows(inventory.read_inventory_report(spark, out).select("stock_code"))
    ) == [("A1",), ("NEW",)]


def test_monitoring_history_lists_each_run_once_and_marks_the_latest(spark, tiny, out):
    latest_df = monitoring.weekly_monitoring_run(
        spark, tiny, out, run_id="scheduled:2011-11-07"
    )
    history_pdf = (
        histories.monitoring_history(spark, tiny, out)
        .toPandas()
        .sort_values("current_end")
    )

    assert list(history_pdf.run_id) == [
        "scheduled:2011-09-08",
        "scheduled:2011-10-08",
        "scheduled:2011-11-07",
    ]
    assert list(zip(history_pdf.window_name, history_pdf.is_latest)) == [
        (f"Window_{n}", n == 3) for n in (1, 2, 3)
    ]
    dates = np.array([row[0] for row in read_table_rows(tiny, "demand_history")])
    assert list(history_pdf.current_rows) == [
        sum(dates[dates >= date(2011, 8, 12)] <= end) for end in history_pdf.current_end
    ]
    scores = (
        run_duckdb_query(tiny, monitoring_sql.FEATURE_DRIFT).to_pandas().drift_score
    )
    assert history_pdf.max_drift_score.iloc[-1] == pytest.approx(scores.max())
    assert_same_rows(
        histories.read_monitoring_history(spark, out, latest_only=True).select(
            *latest_df.columns
        ),
        latest_df,
    )


def test_retraining_history_lists_each_run_once_and_marks_the_latest(spark, tiny, out):
    cutoffs = [TRAINING_CUTOFF, date(2011, 9, 10), TRAINING_CUTOFF]
    history_pdf = (
        histories.retraining_history(spark, tiny, out, cutoffs=cutoffs)
        .toPandas()
        .sort_values("cutoff_date")
    )
    latest_df = retraining.weekly_retraining_run(spark, tiny).drop(
        "eligible_products", "holdout_rows"
    )

    assert dict(zip(history_pdf.run_id, history_pdf.is_latest)) == {
        "scheduled:2011-09-10": False,
        "scheduled:2011-11-09": True,
    }
    dates = np.array([row[0] for row in read_table_rows(tiny, "demand_history")])
    assert list(history_pdf.train_rows) == [
        sum(dates <= cutoff) for cutoff in history_pdf.cutoff_date
    ]
    assert {
        row.run_id for row in read_run_log(OutputFolder(spark, out)).collect()
    } == set(history_pdf.run_id)
    assert list(history_pdf.candidate_status == "ACTIVE_PRODUCTION") == list(
        history_pdf.improvement_pct > 2
    )
    assert_same_rows(
        histories.read_retraining_history(spark, out, latest_only=True).select(
            *latest_df.columns
        ),
        latest_df,
    )
