"""Test that partition size, broadcast size and the number of recomputations stay bounded as the input grows."""

import math
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_same_rows,
    make_demand_rows,
    create_df,
    line,
    run_duckdb_query,
    collect_rows,
    read_table_rows,
    write_tables,
)
from tillcast.operators import (
    cleaning,
    grouping,
    product_sales,
    profiling,
    series,
    uploads,
    validation,
)
from tillcast.plans import (
    customers,
    demand,
    demand_sql,
    exploration,
    inventory,
    ledger,
    retraining,
    revenue,
)
from tillcast.plans.inputs import read_demand, read_ledger
from tillcast.settings import ALL_PRODUCTS, TRAINING_CUTOFF
from tillcast.sources import schemas
from tillcast.sources.outputs import OutputFolder
from tillcast.streaming import sales

LEDGER_JOBS = [
    ledger.late_delivery_upsert,
    ledger.clean_sales,
    sales.stream_clean_sales,
    inventory.invoices_to_inventory_plan,
    demand.prepare_daily_demand,
    demand.stored_product_lookup,
    sales.stream_daily_demand,
    exploration.quality_flag_counts,
    revenue.business_overview,
    revenue.top_countries_by_revenue,
    revenue.monthly_revenue,
    customers.churn_scores,
    customers.customer_segmentation,
    customers.churn_model_training,
    customers.score_churn_requests,
    customers.segment_profile,
]


@pytest.fixture
def plans_of(spark, tiny, capsys, monkeypatch):
    """Return a function that runs a job and captures the physical plans of its result, checkpoints and writes."""
    dataframe_cls = type(spark.range(0))

    def wrap_with_explain(func):
        def wrapper(*args, **kwargs):
            next(arg for arg in args if isinstance(arg, dataframe_cls)).explain()
            return func(*args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", wrap_with_explain(dataframe_cls.checkpoint)
    )
    for method in ("write_table", "write_json"):
        monkeypatch.setattr(
            OutputFolder, method, wrap_with_explain(getattr(OutputFolder, method))
        )

    def capture_plans(job, *args) -> str:
        job(spark, tiny, *args).explain()
        return capsys.readouterr().out

    return capture_plans


@pytest.mark.parametrize("rows", [0, 1, 10**6, 10**8, 10**11])
def test_partition_count_scales_with_row_count(spark, rows):
    assert rows / grouping.partitions_for(spark, rows) <= grouping.MOST_TASK_ROWS


def test_affected_keys_above_threshold_are_not_broadcast(
    spark, tiny, out, plans_of, monkeypatch
):
    monkeypatch.setattr(uploads, "MAX_BROADCAST_ROWS", 100)
    assert not re.search(
        r"BroadcastHashJoin \[stock_code#\d+, demand_date",
        plans_of(demand.demand_upload_merge, out),
    )
    assert_same_rows(
        demand.demand_upload_merge(spark, tiny, out),
        run_duckdb_query(tiny, demand_sql.DEMAND_UPLOAD_MERGE),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_upsert_returns_only_affected_keys(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(uploads, "MAX_BROADCAST_ROWS", broadcast_rows)
    last_day = TRAINING_CUTOFF
    previous_day = TRAINING_CUTOFF - timedelta(days=1)
    history_df = create_df(
        spark, make_demand_rows("A", [1, 2, 3]), schemas.DEMAND_HISTORY
    )
    accepted_df = create_df(
        spark,
        [(7, last_day, "A", 9.0), (7, last_day, "C", 4.0)],
        schemas.DEMAND_UPLOADS,
    )
    affected_keys_df = create_df(
        spark,
        [("A", previous_day), ("A", last_day), ("B", last_day)],
        "stock_code string, demand_date date",
    )
    assert_same_rows(
        uploads.upsert_uploads(history_df, accepted_df, affected_keys_df),
        [
            ("A", previous_day, 2.0, None, "kept"),
            ("A", last_day, 9.0, 7, "updated"),
            ("B", last_day, None, None, None),
        ],
    )


@pytest.mark.parametrize("job", LEDGER_JOBS)
def test_full_row_shuffles_use_bounded_partitions(tiny, plans_of, monkeypatch, job):
    monkeypatch.setattr(
        grouping,
        "MOST_TASK_ROWS",
        math.ceil(len(read_table_rows(tiny, "invoice_lines")) / 2.5),
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*price#.*, (\d+)\), (\w+)", plans_of(job)
    )
    assert set(shuffles) == {("3", "REPARTITION_BY_NUM")}


def test_null_invoice_lines_are_deduplicated_without_skew(spark, monkeypatch):
    monkeypatch.setattr(grouping, "MOST_TASK_ROWS", 100)
    rows = [
        line(invoice=None, quantity=n, price=price)
        for n in range(200)
        for price in (0.0, -0.0, NAN, -NAN)
    ]
    deduplicated_df = cleaning.deduplicate_lines(
        create_df(spark, rows, schemas.INVOICE_LINES),
        len(rows),
        F.count("*").alias("copies"),
    )
    partition_ids, copy_counts = zip(
        *collect_rows(deduplicated_df.select(F.spark_partition_id(), "copies"))
    )
    assert copy_counts == (2,) * 400 and max(Counter(partition_ids).values()) < 100


def dense_demand(spark, data_dir: str):
    products, _ = product_sales.clean_and_aggregate(*read_ledger(spark, data_dir))
    return product_sales.build_dense_demand(products)


def test_lines_are_partitioned_by_product_before_daily_aggregation(plans_of):
    assert "Exchange hashpartitioning(coalesce(stock_code" in plans_of(dense_demand)


def test_correlated_columns_are_adjacent_in_shuffle(plans_of):
    plans = plans_of(dense_demand)
    assert re.search(r"AS invoice#\d+, country#", plans) and re.search(
        r"customer_id#\d+L, invoice_date#\d+\]", plans
    )


@pytest.mark.parametrize("products", [1, 12, 200])
def test_daily_aggregation_uses_single_shuffle(tmp_path, plans_of, products):
    lines = [line(invoice=str(n), stock_code=f"A{n % products}") for n in range(200)]
    data_dir = write_tables(tmp_path, invoice_lines=lines, service_codes=[("POST",)])
    plans = plans_of(
        lambda spark, _: product_sales.clean_and_aggregate(
            *read_ledger(spark, data_dir)
        )[0].days
    )
    assert plans.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("other_products", [0, 400])
def test_product_totals_match_whether_partitioned_by_day_or_year(
    spark, tmp_path, other_products
):
    timestamps = [datetime(year, 1, 3, 10) for year in (2009, 2010, 2011)]
    lines = [line(invoice_date=ts) for ts in timestamps] + [
        line(description="CUP", quantity=n) for n in (2, 3)
    ]
    other_lines = [line(stock_code=f"B{n}") for n in range(other_products)]
    data_dir = write_tables(
        tmp_path,
        invoice_lines=[*lines, line(stock_code=" a1"), *other_lines],
        service_codes=[],
    )
    products, _ = product_sales.clean_and_aggregate(*read_ledger(spark, data_dir))
    assert_same_rows(
        product_sales.compute_eligibility(products).filter(F.col("stock_code") == "A1"),
        [("A1", "MUG", timestamps[0].date(), timestamps[-1].date(), 3, 8, 5, False)],
    )


def test_find_hot_keys_returns_only_skewed_non_null_keys(spark):
    codes = ["hot"] * 300 + [None] * 300 + [f"k{n}" for n in range(400)]
    assert grouping.find_hot_keys(
        create_df(spark, zip(codes), "code string"), len(codes), F.col("code")
    ) == ["hot"]


def test_dense_demand_does_not_join_product_names(spark, tiny, capsys):
    dense_demand(spark, tiny).explain()
    assert "Join" not in capsys.readouterr().out


def test_daily_demand_validation_and_write_share_one_shuffle(
    spark, plans_of, monkeypatch
):
    monkeypatch.setattr(
        validation,
        "require_sound_demand",
        lambda dense_df: validation.count_demand_faults(dense_df).explain(),
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    plans = plans_of(demand.prepare_daily_demand).split("== Physical Plan ==")
    validation_plan, write_plan = (
        plan.split("InMemoryTableScan")[0] for plan in plans if "offset#" in plan
    )
    assert not re.search(
        "Exchange (hash|range)partitioning", validation_plan + write_plan
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_report_duplicate_and_invoice_counts_share_one_shuffle(plans_of):
    plans = plans_of(exploration.sales_exploration_report).split("== Physical Plan ==")
    (item_plan,) = (plan for plan in plans if "copies#" in plan)
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", item_plan)
    ]
    assert shuffle_keys == [["item", "description"], ["description", "share"]]


@pytest.mark.parametrize("days", [-9000, -30, 0, 9000])
def test_split_timelines_match_packed_series_at_any_cutoff(spark, awkward, days):
    demand_df = read_demand(spark, awkward)
    cutoff = TRAINING_CUTOFF + timedelta(days=days)
    split_df = series.split_timelines_at(
        series.eligible_timelines(demand_df, ALL_PRODUCTS), cutoff
    )
    assert_same_rows(
        split_df, series.pack_series(demand_df, cutoff).drop("active_days")
    )


def test_shared_history_stays_cached_until_outer_context_exits(spark, tiny):
    with retraining.cached_history(read_demand(spark, tiny)) as outer_dfs:
        with retraining.cached_history(read_demand(spark, tiny)) as inner_dfs:
            assert all(
                inner_df.sameSemantics(outer_df)
                for inner_df, outer_df in zip(inner_dfs, outer_dfs)
            )
        assert all(df.storageLevel.useMemory for df in outer_dfs)
    assert not any(df.storageLevel.useMemory for df in outer_dfs)


def test_invoice_count_per_item_ignores_whitespace_padding(spark):
    lines_df = create_df(
        spark,
        [line(), line(stock_code=" A1"), line(invoice="1001 ")],
        schemas.INVOICE_LINES,
    )
    _, best_sellers_df = profiling.flags_and_best_sellers(lines_df)
    assert (
        collect_rows(best_sellers_df.select("stock_code", "units", "invoices"))
        == [("A1", 3, 1)] * 2
    )


def test_report_splits_only_skewed_items_across_partitions(spark, monkeypatch):
    partitioned_dfs = []

    def gather_spy(*args):
        partitioned_dfs.append(grouping.gather(*args))
        return partitioned_dfs[-1]

    monkeypatch.setattr(grouping, "MOST_TASK_ROWS", 200)
    monkeypatch.setattr(profiling, "gather", gather_spy)
    descriptions = ["MUG"] * 400 + [None] * 400 + [f"CUP {n % 40}" for n in range(400)]
    lines = [
        line(invoice=str(n), description=description)
        for n, description in enumerate(descriptions)
    ]
    profiling.flags_and_best_sellers(create_df(spark, lines, schemas.INVOICE_LINES))

    partition_counts = Counter(
        description
        for description, _ in set(
            collect_rows(
                partitioned_dfs[0].select("description", F.spark_partition_id())
            )
        )
    )
    assert partition_counts.pop("MUG") == partition_counts.pop(None) == 6 and set(
        partition_counts.values()
    ) == {1}


@pytest.mark.parametrize("other_items", [0, 400])
def test_flags_and_best_sellers_are_unaffected_by_skew_handling(spark, other_items):
    edge_cases = [
        line(invoice=invoice)
        for invoice in ("1001", " 1001", "1002", "", " ", "C1003", None)
    ]
    edge_cases += [line(stock_code=code) for code in (" A1", "A2", None)] + [
        line(description=description) for description in ("", None)
    ]
    edge_cases += [line(price=price) for price in (0.0, -0.0, NAN, None)] + [
        line(quantity=-1, invoice_date=None),
        (None,) * 8,
    ]
    other_lines = [
        line(stock_code=f"B{n}", description=f"CUP {n}") for n in range(other_items)
    ]
    lines_df = create_df(
        spark, edge_cases + edge_cases[::3] + other_lines, schemas.INVOICE_LINES
    )
    flags_df, best_sellers_df = profiling.flags_and_best_sellers(lines_df)
    assert_same_rows(flags_df, profiling.quality_flags(lines_df))
    assert_same_rows(
        best_sellers_df, profiling.best_sellers(profiling.filter_valid_lines(lines_df))
    )


def test_report_counts_active_days_without_extra_shuffle(spark, capsys):
    timestamps = [
        datetime(2011, 1, 3, 10),
        datetime(2011, 1, 3, 11),
        datetime(2011, 1, 4),
        None,
    ]
    lines = [line(invoice_date=ts) for ts in timestamps * 2] + [
        line(stock_code=code) for code in (" A1", None)
    ]
    lines.append(line(stock_code="B2", invoice_date=None))
    _, activity_df, _ = profiling.counts_in_one_pass(
        profiling.filter_valid_lines(create_df(spark, lines, schemas.INVOICE_LINES))
    )
    activity_df.explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)\)", capsys.readouterr().out
    )
    assert [keys.count("#") for keys in shuffle_keys] == [1, 1]
    assert_same_rows(activity_df, [(0, 1), (2, 1)])
