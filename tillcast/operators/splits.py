"""Time-based train, validation and holdout splits, with data leakage checks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.settings import VALIDATION_DAYS


def split_at(demand: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split demand into the history up to and including ``cutoff`` and the holdout after it."""
    return demand.filter(F.col("demand_date") <= cutoff), demand.filter(
        F.col("demand_date") > cutoff
    )


def assign_splits(
    demand: DataFrame, cutoff: date, validation_rows: int = VALIDATION_DAYS
) -> DataFrame:
    """Label each row as ``train``, ``validation`` or ``holdout`` in ``split_name``.

    A product's last ``validation_rows`` rows up to the cutoff form its validation set. If that leaves
    no training rows, they are labelled ``too_short`` instead.
    """
    is_history = F.col("demand_date") <= cutoff
    product_window = Window.partitionBy("stock_code").orderBy("demand_date")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    train_rows = F.count_if(is_history).over(unbounded_window) - validation_rows
    return demand.withColumn(
        "split_name",
        F.when(~is_history, "holdout")
        .when(train_rows <= 0, "too_short")
        .when(F.row_number().over(product_window) <= train_rows, "train")
        .otherwise("validation"),
    )


def assert_split_order(splits: DataFrame) -> DataFrame:
    """Add a lazy check that fails the query if a product's splits overlap or are out of order.

    The check reuses the sort from :func:`assign_splits`, so it needs no extra pass over the data.
    """
    product_window = Window.partitionBy("stock_code").orderBy("demand_date")
    split_index = (
        F.when(F.col("split_name") == "holdout", 2)
        .when(F.col("split_name") == "train", 0)
        .otherwise(1)
    )
    prev_split_index = F.lag(split_index).over(product_window)
    is_same_date = F.lag("demand_date").over(product_window) == F.col("demand_date")
    has_overlap = (prev_split_index > split_index) | (
        (prev_split_index < split_index) & is_same_date
    )
    overlap_error = F.raise_error(
        F.concat(F.lit("Splits overlap in time for product "), "stock_code")
    )
    return splits.withColumn(
        "split_name", F.when(has_overlap, overlap_error).otherwise(F.col("split_name"))
    )
