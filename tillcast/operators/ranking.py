"""Top-k selection and row numbering within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName
from tillcast.session import checkpoint


def top_k(df: DataFrame, k: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, numbered from 1 in a leading ``place`` column.

    Each task emits only its local top ``k``, and the unpartitioned window processes at most ``k`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def with_group_row_number(
    df: DataFrame, group_key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group sorted by ``order_by``.

    A window would sort an entire group in one task. Instead, one range sort spreads a large group across
    partitions, and row numbers are offset by the group's row count in the preceding partitions. The
    sorted rows are checkpointed because range boundaries are sampled and must not change between uses.
    """
    sorted_df = checkpoint(
        df.orderBy(group_key, *order_by).withColumns(
            {
                "part": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_window = (
        Window.partitionBy(group_key)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = (
        sorted_df.groupBy(group_key, "part")
        .agg(F.count("*").alias("rows"), F.max("position").alias("last_position"))
        .select(
            group_key,
            "part",
            (F.sum("rows").over(cumulative_window) - F.col("last_position")).alias(
                "offset"
            ),
        )
    )
    return sorted_df.join(offsets, [group_key, "part"]).select(
        *df.columns, (F.col("position") + F.col("offset")).cast("int").alias("place")
    )
