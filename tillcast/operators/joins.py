"""Lookup joins that handle skewed join keys by salting or broadcasting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import get_shuffle_partitions

# Hot keys are split into salt buckets, sized so that this many fill one shuffle partition.
PIECES_PER_PARTITION = 8

# Row limit for broadcasting a narrow table of IDs and counts (tens of megabytes).
MAX_BROADCAST_ROWS = 500_000


def _find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return the keys that need salting, with their number of salt buckets in ``pieces``.

    Each hot key fills more than one bucket, so there are fewer hot keys than total buckets,
    regardless of data size.
    """
    total_buckets = PIECES_PER_PARTITION * get_shuffle_partitions(counts.sparkSession)
    num_salts = F.ceil(
        F.col("count") / counts.agg(F.sum("count")).scalar() * total_buckets
    )
    return counts.select(key, num_salts.alias("pieces")).filter(F.col("pieces") > 1)


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` (one row per ``key``) with a salted inner, left, semi or anti join.

    Rows with a hot key are salted by a hash of the ``spread_by`` columns, and only those keys' lookup
    rows are replicated per salt. Null keys match nothing and are distributed across all partitions.
    The result equals that of a plain join. Pass a precomputed ``count`` of rows per key as
    ``counts`` to avoid an extra scan.
    """
    hot_keys_df = F.broadcast(
        _find_hot_keys(rows.groupBy(key).count() if counts is None else counts, key)
    )
    num_salts = F.coalesce("pieces", F.lit(1))
    salt_hash = F.xxhash64(*spread_by)
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        "piece",
        F.when(F.col(key).isNull(), salt_hash).otherwise(F.pmod(salt_hash, num_salts)),
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("pieces")
        .join(replicated_df.drop("pieces"), [key, "piece"], how)
        .drop("piece")
    )


def can_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a narrow table is small enough to broadcast to every executor."""
    return lookup_df.count() <= MAX_BROADCAST_ROWS


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str] = (),
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Broadcast ``lookup_df`` if it is small enough, to avoid a shuffle; otherwise use :func:`salted_lookup_join`.

    ``lookup_df`` must be narrow and cheap to count (e.g. checkpointed). Omit ``spread_by`` to skip
    salting when the join key cannot be skewed.
    """
    if can_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    return (
        salted_lookup_join(rows, lookup_df, key, spread_by, how, counts)
        if spread_by
        else rows.join(lookup_df, key, how)
    )
