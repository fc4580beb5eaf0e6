"""Tests for incremental tables: batch replays, compaction, partition pruning and data skipping."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, create_df, collect_rows, get_scan_metric
from tillcast.sources import incremental
from tillcast.sources.incremental import DeduplicatedTable, KeyedTable
from tillcast.sources.outputs import OutputFolder

EVENTS_SCHEMA = "id int, time timestamp_ntz"


@pytest.fixture
def events(spark, out) -> DeduplicatedTable:
    return DeduplicatedTable(
        OutputFolder(spark, out), "events", EVENTS_SCHEMA, "time", ["id", "time"]
    )


def test_running_totals_are_correct_after_compaction_and_replays(
    spark, out, monkeypatch
):
    monkeypatch.setattr(incremental, "MERGE_PIECES", 2)
    schema = "key string, units bigint"
    totals = KeyedTable(OutputFolder(spark, out), "totals", schema, None, ["key"])
    for batch_no in (0, 1, 1, 2, 3, 3, 4):
        totals.add(
            batch_no, create_df(spark, [("all", 1), (f"only {batch_no}", 5)], schema)
        )

    assert_same_rows(
        totals.read(), [("all", 5), *((f"only {batch_no}", 5) for batch_no in range(5))]
    )
    input_dirs = {tuple(path.split("/")[-4:-2]) for path in totals.read().inputFiles()}
    assert input_dirs == {("batch_no=3", "merged"), ("batch_no=4", "new")}
    with pytest.raises(RuntimeError, match="already has batches"):
        totals.add(0, create_df(spark, [], schema))


def test_append_deduplicates_across_sparse_dates(spark, events):
    days = [
        date(1, 1, 1),
        *(date(2011, 1, 1) + timedelta(days=n * n) for n in range(50)),
    ]
    times = (datetime.min.time(), datetime.max.time())
    rows = [
        (None, None),
        *(
            (n, datetime.combine(day, time))
            for n, day in enumerate(days)
            for time in times
        ),
    ]

    events.append(0, create_df(spark, rows, EVENTS_SCHEMA))

    assert collect_rows(
        events.append(1, create_df(spark, [*rows, (7, None)], EVENTS_SCHEMA))
    ) == [(7, None)]


def test_single_day_read_prunes_to_month_partition_after_compaction(spark, events):
    for batch_no in range(10):
        rows = [(batch_no, datetime(2011, month, batch_no + 1)) for month in (1, 2, 3)]
        events.write(batch_no, create_df(spark, rows, EVENTS_SCHEMA).coalesce(1))

    single_day_df = events.read(days=[date(2011, 2, 4)])

    assert (
        collect_rows(single_day_df) == [(3, datetime(2011, 2, 4))]
        and events.read().count() == 30
    )
    input_dirs = {path.rpartition("/")[0] for path in single_day_df.inputFiles()}
    assert len(input_dirs) == 3 and all(
        input_dir.endswith("=201102") for input_dir in input_dirs
    )


def test_single_day_read_skips_most_rows_in_month_partition(spark, events):
    every_five_seconds = (
        "timestampadd(SECOND, 5 * id, TIMESTAMP_NTZ '2010-01-01') AS time"
    )
    events.append(
        0,
        spark.range(400_000)
        .selectExpr("0 AS id", every_five_seconds)
        .repartition(2, "time"),
    )
    assert (
        17_280
        <= get_scan_metric(events.read(days=[date(2010, 1, 10)]), "numOutputRows")
        < 100_000
    )
