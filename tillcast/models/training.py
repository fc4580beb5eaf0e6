"""Partitioning of training data for MLlib."""

import math

from pyspark.sql import DataFrame

# MLlib makes hundreds of passes over its input, so avoid over-partitioning small inputs. Target the
# smaller size up to this many partitions; add more only once they reach the larger size.
FIRST_PARTITIONS = 64
SMALL_PARTITION_ROWS = 65_000
LARGE_PARTITION_ROWS = 1_000_000


def partition_count(row_count: int) -> int:
    num_small_partitions = min(
        math.ceil(row_count / SMALL_PARTITION_ROWS), FIRST_PARTITIONS
    )
    return max(num_small_partitions, math.ceil(row_count / LARGE_PARTITION_ROWS), 1)


def repartition_deterministically(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition and sort ``df``, which has ``row_count`` rows, so that its layout depends only on its data.

    MLlib draws random numbers by partition and row position. With this layout a seed gives the same
    model regardless of the input files, the cluster size or any recomputation.
    """
    return df.repartition(partition_count(row_count), key).sortWithinPartitions(key)
