"""Tests for report and extract parameters, output files, and approximation error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    read_csv_records,
    get_file_mtimes,
    read_json_records,
    line,
    run_duckdb_query,
    collect_rows,
    read_table_rows,
    write_tables,
)
from tillcast.plans import (
    baselines,
    blends,
    exploration,
    exploration_sql,
    inventory,
    planner,
    revenue,
    revenue_sql,
)
from tillcast.plans.inputs_sql import SALES
from tillcast.settings import SalesSelection, StockPolicy
from tillcast.sources.extracts import read_extracts
from tillcast.sources.outputs import OutputFolder, run_folder_name


@pytest.mark.parametrize("tables", ["tiny", "awkward", "empty"])
def test_exploration_report_writes_every_table(spark, request, out, tables):
    data_dir = request.getfixturevalue(tables)
    exploration.sales_exploration_report(spark, data_dir, out)
    profiles = {path.name for path in Path(out).iterdir() if path.is_dir()} - {
        "headline"
    }
    assert len(profiles) == 9
    for name in profiles:
        assert_same_rows(
            spark.read.parquet(f"{out}/{name}"),
            run_duckdb_query(data_dir, getattr(exploration_sql, name.upper())),
        )


@pytest.mark.parametrize("quantities", [[7, 7], [1, 2], [10, 15, 35], [51]])
def test_quantity_histogram_matches_sql_on_small_inputs(spark, tmp_path, quantities):
    data_dir = write_tables(
        tmp_path, invoice_lines=[line(quantity=quantity) for quantity in quantities]
    )
    assert_same_rows(
        exploration.quantity_histogram(spark, data_dir),
        run_duckdb_query(data_dir, exploration_sql.QUANTITY_HISTOGRAM),
    )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_approx_percentiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        WITH {exploration_sql.VALID_LINES}
        SELECT month, list(quantity ORDER BY quantity)
        FROM (SELECT unnest(['ALL', strftime(sale_date, '%Y-%m')]) AS month, quantity FROM valid)
        WHERE month IS NOT NULL GROUP BY ALL"""
    quantities_by_month = dict(collect_rows(run_duckdb_query(data_dir, sql)))

    estimates = collect_rows(exploration.approx_quantity_percentiles(spark, data_dir))

    assert len(estimates) == 6 * len(quantities_by_month)
    for month, percent, size, quantity in estimates:
        lower_rank = bisect_left(quantities_by_month[month], quantity)
        upper_rank = bisect_right(quantities_by_month[month], quantity)
        assert size == len(quantities_by_month[month]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percent / 100 + 0.001) * size + 1
            and upper_rank >= (percent / 100 - 0.001) * size - 1
        )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_approx_monthly_reach_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        WITH {SALES}, lines AS (SELECT *, date_trunc('month', invoice_date)::DATE AS month FROM sales)
        SELECT month_start,
               count(DISTINCT invoice) FILTER (month = month_start),
               count(DISTINCT customer_id) FILTER (month = month_start),
               count(DISTINCT invoice), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT month AS month_start FROM lines) JOIN lines ON month <= month_start GROUP BY ALL"""
    exact = {
        month: pytest.approx(counts, rel=0.05, abs=2)
        for month, *counts in collect_rows(run_duckdb_query(data_dir, sql))
    }
    assert {
        month: counts
        for month, *counts in collect_rows(
            revenue.approx_monthly_reach(spark, data_dir)
        )
    } == exact


def test_overview_uses_cached_summary_until_refreshed(spark, tiny, awkward, out):
    initial_rows = collect_rows(revenue.business_overview(spark, tiny, out))
    (summary,) = read_json_records(f"{out}/business_overview")

    assert sum(
        month["revenue"] for month in summary["monthly_revenue"]
    ) == pytest.approx(summary["revenue"])
    assert (
        collect_rows(revenue.business_overview(spark, "no-such-folder", out))
        == initial_rows
    )
    refreshed_df = revenue.business_overview(spark, awkward, out, refresh=True)
    assert_same_rows(
        refreshed_df, run_duckdb_query(awkward, revenue_sql.BUSINESS_OVERVIEW)
    )


# Synthetic examples of a corrupt summary file.
@pytest.mark.parametrize(
    "damaged", ["", '{"line_count": 5, "reve', '{"other": 1}', '{"line_count": "many"}']
)
def test_corrupt_overview_is_recomputed(spark, tiny, out, damaged):
    summary_dir = Path(OutputFolder.at(spark, out).location("business_overview"))
    summary_dir.mkdir()
    (summary_dir / "part-0.json").write_text(damaged)
    (summary_dir / "_SUCCESS").touch()
    assert_same_rows(
        revenue.business_overview(spark, tiny, out),
        run_duckdb_query(tiny, revenue_sql.BUSINESS_OVERVIEW),
    )


def test_revenue_extracts_are_sorted(spark, small, out):
    monthly_rows = collect_rows(revenue.filtered_monthly_revenue(spark, small, out))
    revenue.top_products_by_revenue(spark, small, out, count=3)
    assert [
        row["month_start"] for row in read_csv_records(f"{out}/monthly_revenue")
    ] == sorted(str(row[0]) for row in monthly_rows)
    assert [row["place"] for row in read_csv_records(f"{out}/top_products")] == [
        "1",
        "2",
        "3",
    ]

    assert revenue.monthly_revenue(
        spark, small, out, selection=SalesSelection(countries=[])
    ).isEmpty()
    assert read_csv_records(f"{out}/monthly_revenue") == []


def test_country_only_filter_keeps_all_months(spark, tmp_path):
    timestamps = (datetime(2009, 1, 5), datetime(2012, 1, 5))
    lines = [
        line(invoice_date=timestamp, country=country)
        for timestamp in timestamps
        for country in ("Spain", "Peru")
    ]
    data_dir = write_tables(tmp_path, invoice_lines=lines, service_codes=[])
    monthly_df = revenue.monthly_revenue(
        spark, data_dir, selection=SalesSelection(countries=["Spain"])
    )
    assert_same_rows(
        monthly_df.select("month_start", "revenue"),
        [(date(2009, 1, 1), 2.5), (date(2012, 1, 1), 2.5)],
    )


@pytest.mark.parametrize(
    "job",
    [
        revenue.top_countries_by_revenue,
        revenue.top_products_by_revenue,
        revenue.country_month_kpis,
    ],
)
def test_sales_selection_matches_prefiltered_input(spark, awkward, tmp_path, job):
    selection = SalesSelection(
        countries=["Corvessa", "Dunhollow", ""], last_day=date(2011, 9, 14)
    )
    lines = [
        row
        for row in read_table_rows(awkward, "invoice_lines")
        if row[7] in selection.countries and row[4]
    ]
    filtered_lines = [row for row in lines if row[4].date() <= selection.last_day]
    filtered_dir = write_tables(
        tmp_path,
        invoice_lines=filtered_lines,
        service_codes=read_table_rows(awkward, "service_codes"),
    )
    assert_same_rows(
        job(spark, awkward, selection=selection),
        run_duckdb_query(filtered_dir, getattr(revenue_sql, job.__name__.upper())),
    )


def test_inventory_extracts_are_sorted_by_priority(spark, small, out):
    product_count = inventory.inventory_plan(spark, small, out).count()
    totals = [
        float(row["total_forecast"])
        for row in read_csv_records(f"{out}/inventory_recommendations")
    ]
    risk_levels = [
        row["risk_level"] for row in read_csv_records(f"{out}/stockout_risk")
    ]
    assert len(totals) == len(risk_levels) == product_count
    assert totals == sorted(totals, reverse=True) and risk_levels == sorted(
        risk_levels, key=["HIGH", "MEDIUM", "LOW"].index
    )


@pytest.mark.parametrize(
    "change",
    [
        {"lead_days": 0},
        {"service_level": 0.49},
        {"service_level": 1},
        {"review_days": -1},
    ],
)
def test_stock_policy_rejects_invalid_parameters(change):
    with pytest.raises(ValueError):
        StockPolicy(**change)


def test_policy_grid_rejects_invalid_lead_time(spark, tiny):
    with pytest.raises(ValueError, match="lead time"):
        inventory.inventory_policy_grid(spark, tiny, lead_days=[7, 0])


def test_backtest_rerun_overwrites_only_selected_window(spark, tiny, out):
    expected = collect_rows(baselines.rolling_origin_backtest(spark, tiny, out))
    mtimes_before = get_file_mtimes(out)

    assert_same_rows(
        baselines.rolling_origin_backtest(spark, tiny, out, windows=["Window_2"]),
        expected,
    )
    changed_files = mtimes_before.items() ^ get_file_mtimes(out).items()
    assert changed_files and all("Window_2" in path for path, _ in changed_files)
    with pytest.raises(ValueError, match="Window_9"):
        baselines.rolling_origin_backtest(spark, tiny, out, windows=["Window_9"])


def test_weight_search_logs_selected_metric_for_every_weight(spark, tiny, out):
    best_pdf = (
        blends.blend_weight_search(spark, tiny, out, metric="sMAPE")
        .toPandas()
        .set_index("stock_code")
    )
    scores_by_product = (
        spark.read.parquet(f"{out}/blend_search_log")
        .toPandas()
        .groupby("stock_code")["score"]
    )
    assert set(scores_by_product.size()) == {21}
    assert best_pdf["best_smape"].to_dict() == pytest.approx(
        scores_by_product.min().to_dict(), abs=1e-4
    )


def test_republishing_overwrites_only_target_run(spark, tiny, awkward, out):
    planner.publish_model_predictions(spark, tiny, out, run_id="a:1")
    mtimes_before = get_file_mtimes(f"{out}/{run_folder_name('a:1')}")
    planner.publish_model_predictions(spark, awkward, out, run_id="a/1")

    assert planner.publish_model_predictions(
        spark, tiny, out, run_id="a/1", models=["a/b"]
    ).isEmpty()
    assert get_file_mtimes(f"{out}/{run_folder_name('a:1')}") == mtimes_before
    extract_dirs = list(
        Path(out, run_folder_name("a/1"), "predictions").glob("model=*")
    )
    assert len(extract_dirs) == 6 and all(
        len({row["model_name"] for row in read_csv_records(path)}) == 1
        for path in extract_dirs
    )


def test_write_rejects_directory_with_unrelated_files(spark, tiny, out):
    unrelated_file = Path(out, "top_products", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.touch()
    with pytest.raises(FileExistsError, match="holds other files"):
        revenue.top_products_by_revenue(spark, tiny, out)
    assert list(get_file_mtimes(out)) == [str(unrelated_file)]


def test_unpublished_run_loads_as_empty_table(spark, out):
    extracts_df = read_extracts(
        OutputFolder(spark, out).for_run("never"), ["production"]
    )
    assert extracts_df.isEmpty() and extracts_df.columns[:2] == [
        "model_name",
        "stock_code",
    ]


@pytest.mark.parametrize("run_id", ["../../up", "a/b", "", "küche", "x" * 999, "*"])
def test_run_folder_names_are_sanitized(run_id):
    name = run_folder_name(run_id)
    assert (
        name.isascii()
        and name.replace("_", "").replace("-", "").isalnum()
        and len(name) < 200
    )
