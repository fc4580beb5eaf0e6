"""Daily demand aggregation per product, with gap filling for missing dates.

After daily aggregation, a product has at most one row per calendar day. This bounds the size of every
per-product window here, regardless of how many invoice lines the product has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import to_date
from tillcast.functions.numeric import total
from tillcast.operators.grouping import gather
from tillcast.session import get_shuffle_partitions

PRODUCT_DAY = ("stock_code", "demand_date")


def drop_null_product_or_date(sales: DataFrame) -> DataFrame:
    return sales.filter(
        F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull()
    )


def repartition_by_product_day(sales: DataFrame) -> DataFrame:
    """Repartition to a bounded partition size for :func:`daily_totals`. Expects stored sales, which are cheap to count."""
    return gather(sales, sales.count(), "stock_code", to_date("invoice_date"))


def daily_totals(sales: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum units sold per product and day, with any ``extra_aggregates``. Undated lines are grouped under a null date."""
    by_product_day = sales.groupBy(
        "stock_code", to_date("invoice_date").alias("demand_date")
    )
    return by_product_day.agg(total("quantity").alias("demand"), *extra_aggregates)


def date_range(df: DataFrame, date_col: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum dates in ``df`` as scalar subqueries usable in any query."""
    bounds = df.agg(
        F.struct(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    ).scalar()
    return bounds["first"], bounds["last"]


def fill_missing_days(
    totals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Sequence[str],
    date_bounds: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Zero-fill each series' missing days within ``date_bounds``, which defaults to the series' own date range.

    Each row is exploded into the missing days up to the next row, so the dense result is built in place, sorted
    by series and date, and is never joined or shuffled. Days before the start date are dropped.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    start_date, end_date = date_bounds or (F.col(date_col), F.col(date_col))
    start_offset = F.when(
        F.lag(date_col).over(window).isNull() | (start_date > F.col(date_col)),
        F.datediff(start_date, date_col),
    ).otherwise(0)
    end_offset = F.coalesce(
        F.datediff(F.lead(date_col).over(window), date_col) - 1,
        F.datediff(end_date, date_col),
    )
    ranges_df = totals.withColumns({"starts": start_offset, "ends": end_offset}).filter(
        F.col("starts") <= F.col("ends")
    )
    exploded_df = ranges_df.withColumn(
        "offset", F.explode(F.sequence("starts", "ends"))
    )
    filled_cols = {
        name: F.when(F.col("offset") == 0, F.col(name)).otherwise(0)
        for name in measures
    }
    return exploded_df.withColumns(
        {date_col: F.date_add(date_col, F.col("offset")), **filled_cols}
    ).select(*totals.columns)


def trailing_mean(
    value_col: str, window_days: int, keys: Sequence[str], date_col: str
) -> Column:
    """Return the rolling mean over ``window_days`` days, including the current one. Requires a row for every day."""
    return F.avg(value_col).over(
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(1 - window_days, Window.currentRow)
    )


def repartition_by_product(demand: DataFrame) -> DataFrame:
    """Repartition daily rows by product, for compute-heavy work that costs far more per byte than a shuffle read.

    The explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    return demand.repartition(get_shuffle_partitions(demand.sparkSession), "stock_code")
