"""Helpers for large aggregations: partition sizing, hot key detection and multiple groupings in a single pass."""

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName
from tillcast.functions.numeric import total
from tillcast.operators.joins import PIECES_PER_PARTITION
from tillcast.session import checkpoint

# Rows per task: the minimum that justifies the task overhead, the target, and the maximum.
FEWEST_TASK_ROWS = 50_000
USUAL_TASK_ROWS = 350_000
MOST_TASK_ROWS = 2_500_000

# By default, Spark writes a shuffle of up to this many partitions without sorting it in memory.
UNSORTED_PARTITIONS = 200


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Return a partition count, at least 2, that splits ``rows`` rows into partitions that fit in memory."""
    return max(
        min(math.ceil(rows / FEWEST_TASK_ROWS), spark.sparkContext.defaultParallelism),
        min(math.ceil(rows / USUAL_TASK_ROWS), UNSORTED_PARTITIONS),
        math.ceil(rows / MOST_TASK_ROWS),
        2,
    )


def gather(df: DataFrame, rows: int, *keys: ColumnOrName) -> DataFrame:
    """Repartition ``df`` (about ``rows`` rows) ahead of a high-cardinality grouping that includes ``keys``.

    Otherwise Spark would partially aggregate each input split in memory and spill most of it for no benefit.
    """
    return df.repartition(partitions_for(df.sparkSession, rows), *keys)


def _collect_hot_keys(counts: DataFrame, rows: int) -> list:
    threshold = rows / (
        PIECES_PER_PARTITION * partitions_for(counts.sparkSession, rows)
    )
    return [
        row.value
        for row in counts.filter(F.col("count") > threshold).collect()
        if row.value is not None
    ]


def find_hot_keys(df: DataFrame, rows: int, key: Column) -> list:
    """Return the values of ``key`` frequent enough to cause partition skew, given ``rows`` total rows.

    A hot key exceeds ``1 / PIECES_PER_PARTITION`` of an average partition, so there are only a few per partition.
    """
    return _collect_hot_keys(df.groupBy(key.alias("value")).count(), rows)


def count_rows_and_find_hot_keys(df: DataFrame, key: Column) -> tuple[int, list]:
    """Return the row count and the :func:`find_hot_keys` result in one scan, for when the count is not yet known."""
    counts_df = checkpoint(df.groupBy(key.alias("value")).count())
    row_count = counts_df.agg(total("count")).first()[0]
    return row_count, _collect_hot_keys(counts_df, row_count)


def aggregate_by_each(
    df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    *measures: Column,
    within: Sequence[str] = (),
) -> list[DataFrame]:
    """Aggregate ``measures`` by each grouping set and return one DataFrame per set.

    The results are checkpointed together, so they can be reused without caching or recomputing the
    input. No shuffle is needed if ``within`` lists the columns that ``df`` is partitioned by; a group
    that spans several values of those columns then has one row per value.
    """
    keys = list(dict.fromkeys(chain.from_iterable(grouping_sets)))

    def mask_unused_key(key: str) -> Column:
        set_ids = [
            set_id
            for set_id, grouping_set in enumerate(grouping_sets)
            if key in grouping_set
        ]
        return F.when(F.col("key_set").isin(set_ids), F.col(key)).alias(key)

    # Unlike native GROUPING SETS, explode preserves the input partitioning.
    exploded_df = df.withColumn(
        "key_set", F.explode(F.lit(list(range(len(grouping_sets)))))
    )
    totals_df = checkpoint(
        exploded_df.groupBy(*within, "key_set", *map(mask_unused_key, keys))
        .agg(*measures)
        .drop(*within)
    )
    return [
        totals_df.filter(F.col("key_set") == set_id).drop(
            "key_set", *(key for key in keys if key not in grouping_set)
        )
        for set_id, grouping_set in enumerate(grouping_sets)
    ]
