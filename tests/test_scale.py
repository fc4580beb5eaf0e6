"""Tests for skew-handling operators and the query plan properties needed to scale to large inputs."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    run_duckdb_query,
    collect_rows,
    settings,
    read_table_rows,
)
from tillcast.models import tuning
from tillcast.models.sequence import SequenceForecaster
from tillcast.operators import distributions, series
from tillcast.operators.grouping import aggregate_by_each
from tillcast.operators.joins import salted_lookup_join
from tillcast.operators.ranking import with_group_row_number
from tillcast.plans import (
    baselines,
    customers,
    demand,
    evaluation,
    exploration,
    features,
    forecasts,
    ledger,
    ledger_sql,
    retraining,
    revenue,
)
from tillcast.plans.inputs import read_demand
from tillcast.session import checkpoint, run_concurrently, get_shared_dir
from tillcast.settings import ALL_ELIGIBLE_PRODUCTS, TRAINING_CUTOFF
from tillcast.sources import tables


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate planning for large inputs."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


def get_final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.rsplit("== Initial Plan ==", 1)[0]


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"- Exchange (\w+\(?[^)]*)", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    keys = (
        ["hot"] * 600 + [None] * 200 + ["unknown"] * 50 + [f"k{n}" for n in range(50)]
    )
    skewed_df = create_df(
        spark,
        [(key, index // 2) for index, key in enumerate(keys)],
        "key string, number int",
    )
    lookup_df = create_df(
        spark,
        [("hot", 1), ("k3", 2), ("unused", 3), (None, 4)],
        "key string, found int",
    )
    assert_same_rows(
        salted_lookup_join(skewed_df, lookup_df, "key", ["number"], how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    skewed_df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") > 0, F.lit(hot_key)).otherwise("cold")
    )
    joined_df = salted_lookup_join(
        skewed_df,
        create_df(spark, [("hot", 1)], "key string, found int"),
        "key",
        ["id"],
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_rows(
            joined_df.select(F.spark_partition_id(), "found")
        )
    )
    assert max(partition_sizes.values()) < 1000


def test_group_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big"] * 8 + ["a", "z"]), rng.choice([None, 1.0, rng.random()]), n)
        for n in range(3000)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1], -row[2]))
    expected = [
        (*row, row_number)
        for group in ("big", "a", "z")
        for row_number, row in enumerate((r for r in sorted_rows if r[0] == group), 1)
    ]
    numbered_df = with_group_row_number(
        create_df(spark, rows, "g string, x double, n int"),
        "g",
        [F.asc_nulls_last("x"), F.desc("n")],
    )
    assert_same_rows(numbered_df, expected)


def test_two_level_cumulative_sums_match_single_level(spark, as_if_large):
    rng = random.Random(2)
    values = {
        0.0,
        5e-324,
        -5e-324,
        1e308,
        -1e308,
        *(rng.gauss(0, 3) for _ in range(500)),
    }
    values |= {1 + step * 1e-12 for step in range(50)}
    counts_df = create_df(
        spark,
        [(g, v, rng.randrange(9)) for g in "ab" for v in values],
        "g string, value double, rows bigint",
    )
    assert sorted(
        collect_rows(distributions.accumulate(counts_df, ["g"], ["rows"]))
    ) == sorted(
        collect_rows(distributions.accumulate_small_groups(counts_df, ["g"], ["rows"]))
    )


def test_quantile_buckets_stay_balanced_when_values_cluster(spark):
    clustered_df = spark.range(20_000).select(
        F.when(F.col("id") > 9, 1 + F.col("id") * 1e-12).otherwise(F.col("id"))
    )
    bucket_sizes = Counter(
        bucket
        for _, bucket in collect_rows(
            distributions.with_quantile_buckets(clustered_df.toDF("value"))
        )
    )
    assert max(bucket_sizes.values()) < 1000


def test_aggregate_by_each_matches_group_by_with_null_keys(spark):
    df = create_df(
        spark,
        [("a", None, 1), ("a", 1, 2), (None, None, 4), (None, 1, 8)],
        "x string, y int, n int",
    )
    grouping_sets = [["x"], ["y"], ["x", "y"]]
    for keys, aggregated_df in zip(
        grouping_sets, aggregate_by_each(df, grouping_sets, F.sum("n")), strict=True
    ):
        assert_same_rows(aggregated_df, df.groupBy(*keys).agg(F.sum("n")))


@pytest.mark.parametrize(
    "values", [[4], [1, 2], [3, 3, 3, 90], list(range(-50, 51)), [1] * 999 + [10**12]]
)
def test_percentile_interpolation_matches_numpy(spark, values):
    percents = (0, 7, 25, 50, 99, 100)
    counts_df = distributions.value_counts(
        create_df(spark, zip(values), "x bigint"), "x"
    )
    stats = distributions.describe_distribution(counts_df, percents).first()
    assert [stats[f"p{percent}"] for percent in percents] == pytest.approx(
        np.percentile(values, percents)
    )


def test_invoice_line_filters_are_pushed_down(spark, tiny, capsys):
    revenue.top_countries_by_revenue(spark, tiny).explain("formatted")
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", capsys.readouterr().out))
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThan(quantity,0)",
            "GreaterThan(price,0.0)",
            "IsNotNull(country)",
        )
    )


def test_forecasts_prune_description_and_push_down_cutoff(spark, tiny, capsys):
    baselines.moving_average_forecasts(spark, tiny).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "description" not in plan and "LessThanOrEqual(demand_date,2011-11-09)" in plan
    )
    assert re.search(r"row_number\(\), 28, Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        features.feature_matrix,
        features.scaled_demand,
        features.lookback_sequences,
        demand.chronological_split,
        baselines.linear_trend_forecast,
        exploration.monthly_demand,
    ],
)
def test_job_shuffles_once(spark, tiny, capsys, job):
    assert len(find_shuffles(get_final_plan(job(spark, tiny), capsys))) == 1


@pytest.mark.parametrize(
    "job",
    [ledger.cleaning_audit, demand.product_eligibility, revenue.country_month_kpis],
)
def test_full_invoice_lines_are_shuffled_once(spark, tiny, capsys, job):
    assert (
        sum(
            "price" in keys
            for keys in find_shuffles(get_final_plan(job(spark, tiny), capsys))
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        ledger.cleaning_audit,
        demand.product_daily_series,
        demand.schema_quality_audit,
        evaluation.model_leaderboard,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(
    spark, as_if_large, tiny, capsys, job
):
    assert not re.search(
        "NestedLoop|Cartesian", get_final_plan(job(spark, tiny), capsys)
    )


def sequence_trials(spark, data_dir: str):
    forecaster = SequenceForecaster()
    eligible_df = series.pack_eligible(
        read_demand(spark, data_dir), TRAINING_CUTOFF, ALL_ELIGIBLE_PRODUCTS
    )
    trials_df = tuning.run_trials(
        tuning.build_validation_series(eligible_df, TRAINING_CUTOFF, 30), [forecaster]
    )
    return tuning.trial_table(trials_df, forecaster)


@pytest.mark.parametrize(
    "job",
    [
        sequence_trials,
        forecasts.boosted_recursive_forecast,
        forecasts.mixed_ensemble_forecast,
        forecasts.all_model_forecasts,
    ],
)
def test_series_are_shuffled_sorted_and_fitted_once(spark, tiny, capsys, job):
    plan = get_final_plan(job(spark, tiny), capsys)
    assert len(find_shuffles(plan)) == plan.count("ArrowEvalPython") == 1
    assert not re.search(r"Filter .*sort_array", plan)


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return accumulators of rows read per large table. A plain count() reads no values, so it adds nothing."""
    tracked_columns = {"invoice_lines": "quantity", "demand_history": "demand"}
    counters = {name: spark.sparkContext.accumulator(0) for name in tracked_columns}
    original_read = tables.read_as_stored

    def read_and_count(session, data_dir, name):
        def count_rows(values: pa.Array) -> pa.Array:
            counters[name].add(len(values))
            return values

        df = original_read(session, data_dir, name)
        count_udf = F.arrow_udf(count_rows, "bigint").asNondeterministic()
        return (
            df.withColumn(tracked_columns[name], count_udf(tracked_columns[name]))
            if name in tracked_columns
            else df
        )

    monkeypatch.setattr(tables, "read_as_stored", read_and_count)
    return counters


@pytest.mark.parametrize(
    ("job", "table", "scans"),
    [
        (ledger.clean_sales, "invoice_lines", 1),
        (demand.product_daily_series, "invoice_lines", 1),
        (customers.customer_rfm, "invoice_lines", 1),
        (exploration.sales_exploration_report, "invoice_lines", 3),
        (retraining.weekly_retraining_run, "demand_history", 1),
    ],
)
def test_large_tables_have_no_redundant_scans(
    spark, tiny, rows_read, job, table, scans
):
    job(spark, tiny).collect()
    assert rows_read[table].value == scans * len(read_table_rows(tiny, table))


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (ledger.clean_sales, 2),
        (ledger.cleaning_audit, 2),
        (demand.prepare_daily_demand, 3),
    ],
)
def test_ledger_row_count_is_reused_for_shuffle_and_audit(
    spark, tiny, monkeypatch, job, passes
):
    row_counter = spark.sparkContext.accumulator(0)
    original_read = tables.read_as_stored

    def count_rows(flags: pa.Array) -> pa.Array:
        row_counter.add(len(flags))
        return flags

    def read_and_count(session, data_dir, name):
        # Use a filter because a plain count() still evaluates it, whereas a column would be pruned.
        df = original_read(session, data_dir, name)
        count_udf = F.arrow_udf(count_rows, "boolean").asNondeterministic()
        return df.filter(count_udf(F.lit(True))) if name == "invoice_lines" else df

    monkeypatch.setattr(tables, "read_as_stored", read_and_count)
    job(spark, tiny).collect()
    assert row_counter.value == passes * len(read_table_rows(tiny, "invoice_lines"))


def test_incremental_upsert_does_not_rescan_ledger(spark, tiny, out, request):
    ledger.late_delivery_upsert(spark, tiny, out, through_delivery=5)
    ledger_rows_read = request.getfixturevalue("rows_read")["invoice_lines"]
    assert_same_rows(
        ledger.late_delivery_upsert(spark, tiny, out),
        run_duckdb_query(tiny, ledger_sql.LATE_DELIVERY_UPSERT),
    )
    assert ledger_rows_read.value == 0


def test_checkpoints_use_shared_directory(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert (
        get_shared_dir(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_configured_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
