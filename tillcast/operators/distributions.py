"""Exact empirical distributions that scale to high-cardinality data.

A sample is represented as value counts: one row per group and distinct ``value``, with its
frequency. Pre-aggregating collapses repeated values before the sort.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numeric import total
from tillcast.session import get_shuffle_partitions

# Values are split into a few buckets per shuffle partition. Boundaries come from a quantile sketch
# with a few entries per bucket; MAX_BUCKETS caps the sketch at about 200 kB per task.
BUCKETS_PER_PARTITION = 4
SKETCH_ENTRIES_PER_BUCKET = 4
MAX_BUCKETS = 2048


def with_quantile_buckets(counts: DataFrame) -> DataFrame:
    """Add ``band``, a quantile bucket index ordered by value. Buckets are similar in size even for skewed values."""
    num_buckets = min(
        BUCKETS_PER_PARTITION * get_shuffle_partitions(counts.sparkSession), MAX_BUCKETS
    )
    probabilities = F.expr(
        f"array({', '.join(f'{bucket / num_buckets}D' for bucket in range(1, num_buckets))})"
    )
    quantiles = F.percentile_approx(
        F.col("value").cast("double"),
        probabilities,
        SKETCH_ENTRIES_PER_BUCKET * num_buckets,
    )
    boundaries = counts.agg(quantiles).first()[0]
    splits = sorted({-math.inf, 0.0, *(boundaries or []), math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol="value", outputCol="band"
    ).transform(counts)
    return bucketed_df.withColumn("band", F.col("band").cast("int"))


def _cumulative_window(keys: Sequence[str], order_col: str):
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def accumulate_small_groups(
    counts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    value: str = "value",
) -> DataFrame:
    """Add ``next_value``, cumulative sums (``<measure>_so_far``) and totals (``<measure>_total``), ordered by value.

    Each group is sorted in a single task, so use this only for groups of bounded size, such as a product's daily rows.
    """
    cumulative_window = _cumulative_window(keys, value)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.select(
        "*",
        F.lead(value)
        .over(Window.partitionBy(*keys).orderBy(value))
        .alias("next_value"),
        *(
            F.sum(name).over(cumulative_window).alias(f"{name}_so_far")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )


def accumulate(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add the same columns as :func:`accumulate_small_groups`, for groups of any size.

    Cumulative sums are computed in two stages: within value buckets in parallel, and across bucket
    totals. ``counts`` is read for the bucket boundaries and for each stage, so it should be checkpointed.
    """
    bucketed_df = with_quantile_buckets(counts)
    bucket_keys = [*keys, "band"]
    bucket_totals_df = bucketed_df.groupBy(*bucket_keys).agg(
        F.min("value").alias("lowest"), *(F.sum(name).alias(name) for name in measures)
    )
    offsets_df = accumulate_small_groups(
        bucket_totals_df, keys, measures, value="lowest"
    ).select(
        *bucket_keys,
        F.col("next_value").alias("next_band_value"),
        *(
            (F.col(f"{name}_so_far") - F.col(name)).alias(f"{name}_before")
            for name in measures
        ),
        *(f"{name}_total" for name in measures),
    )
    within_bucket_df = bucketed_df.repartition(
        get_shuffle_partitions(counts.sparkSession), *bucket_keys
    ).select(
        "*",
        F.lead("value")
        .over(Window.partitionBy(*bucket_keys).orderBy("value"))
        .alias("next_in_band"),
        *(
            F.sum(name)
            .over(_cumulative_window(bucket_keys, "value"))
            .alias(f"{name}_in_band")
            for name in measures
        ),
    )
    # A shuffle hash join reuses the window's shuffle and holds only the small offsets table in memory.
    return within_bucket_df.join(offsets_df.hint("shuffle_hash"), bucket_keys).select(
        *counts.columns,
        F.coalesce("next_in_band", "next_band_value").alias("next_value"),
        *(
            (F.col(f"{name}_before") + F.col(f"{name}_in_band")).alias(f"{name}_so_far")
            for name in measures
        ),
        *(f"{name}_total" for name in measures),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the ``rows`` for each distinct non-null ``value`` of a column."""
    grouped = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
    return grouped.agg(F.count("*").alias("rows"))


def _percentile(percent: int) -> Column:
    """Build a percentile aggregate over cumulative counts, interpolating linearly between the two nearest values."""
    position = percent * (F.col("rows_total") - 1) / 100
    lower = F.min(F.when(F.col("rows_so_far") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("rows_so_far") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def describe_distribution(
    counts: DataFrame,
    percentiles: Sequence[int],
    *extra_aggs: Column,
    few_values: bool = False,
) -> DataFrame:
    """Summarize value counts in one row: size, mean, sample standard deviation, min, max and exact percentiles.

    ``extra_aggs`` are additional aggregates over ``value`` and ``rows``. Set ``few_values`` when the
    cardinality is bounded; otherwise ``counts`` should be checkpointed.
    """
    weighted_df = counts.withColumn(
        "mass", F.col("value").cast("double") * F.col("rows")
    )
    mean = F.col("mass_total") / F.col("rows_total")
    sum_of_squares = F.sum(F.col("rows") * (F.col("value") - mean) ** 2)
    accumulate_fn = accumulate_small_groups if few_values else accumulate
    return accumulate_fn(weighted_df, [], ["rows", "mass"]).agg(
        total("rows").alias("size"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum("rows") - 1)).alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *(_percentile(percent).alias(f"p{percent}") for percent in percentiles),
        *extra_aggs,
    )
