"""Aggregate cleaned sales into zero-filled daily demand, a description and a sales history per product."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import to_date
from tillcast.functions.numeric import total
from tillcast.functions.text import normalise_code
from tillcast.operators import cleaning
from tillcast.operators.daily_demand import (
    PRODUCT_DAY,
    daily_totals,
    date_range,
    fill_missing_days,
)
from tillcast.operators.grouping import aggregate_by_each, find_hot_keys, partitions_for
from tillcast.session import cached, get_shuffle_partitions
from tillcast.settings import MIN_ACTIVE_DAYS
from tillcast.sources.tables import create_literal_df


class ProductSales(NamedTuple):
    """Cleaned sales with a non-null stock code, aggregated per product by day and by description."""

    # ``demand`` and ``transactions`` per product and day. Undated lines are grouped under a null date.
    days: DataFrame
    # ``lines`` per product and description.
    variants: DataFrame


def _transaction_count() -> Column:
    return F.count("quantity").alias("transactions")


def aggregate_product_sales(sales: DataFrame) -> ProductSales:
    sales_with_code = sales.filter(F.col("stock_code").isNotNull())
    return ProductSales(
        daily_totals(sales_with_code, _transaction_count()),
        cleaning.count_descriptions(sales_with_code),
    )


def _aggregate_in_one_pass(
    lines: DataFrame, *extra_grouping_sets: Sequence[str], within: Sequence[str] = ()
) -> tuple[ProductSales, list[DataFrame]]:
    """Aggregate product sales and count ``lines`` for each extra grouping set.

    ``within`` is passed to :func:`aggregate_by_each` and must not split a product-day across groups.
    """
    product_days, variants, *extra_aggregates = aggregate_by_each(
        lines.withColumn("demand_date", to_date("invoice_date")),
        [PRODUCT_DAY, ("stock_code", "description"), *extra_grouping_sets],
        total("quantity").alias("demand"),
        _transaction_count(),
        F.count("*").alias("lines"),
        within=within,
    )
    if within:
        variants = variants.groupBy("stock_code", "description").agg(
            total("lines").alias("lines")
        )
    has_code = F.col("stock_code").isNotNull()
    return (
        ProductSales(product_days.filter(has_code), variants.filter(has_code)),
        extra_aggregates,
    )


def clean_and_aggregate(
    lines: DataFrame, service_codes: DataFrame
) -> tuple[ProductSales, DataFrame]:
    """Build product sales and the cleaning audit using a stock code count and a single shuffle of the raw lines."""
    row_count = lines.count()
    # Partition by product and year, or by product and day for hot keys, so each task aggregates whole product-days.
    hot_keys = find_hot_keys(lines, row_count, normalise_code("stock_code"))
    sale_date = to_date("invoice_date")
    period = F.when(F.col("stock_code").isin(hot_keys), sale_date).otherwise(
        F.trunc(sale_date, "year")
    )
    reordered = cleaning.reorder_for_shuffle(lines)
    flagged = cleaning.apply_cleaning_rules(
        reordered,
        row_count,
        service_codes,
        owner="stock_code",
        period=period,
        keep_keys=True,
    )
    # Null out the stock code of rejected lines so that they count only towards the audit.
    masked = cleaning.with_outcomes(flagged).withColumn(
        "stock_code", F.when(cleaning.passes_cleaning_rules(), F.col("stock_code"))
    )
    products, (outcomes,) = _aggregate_in_one_pass(
        masked, cleaning.OUTCOME_COLUMNS, within=cleaning.COLOCATION_KEYS
    )
    return products, cleaning.build_cleaning_audit(row_count, outcomes)


def _product_descriptions(products: ProductSales) -> DataFrame:
    return cleaning.most_frequent_descriptions(products.variants).withColumnRenamed(
        "usual_description", "description"
    )


def _zero_fill_demand(
    products: ProductSales,
    date_bounds: tuple[Column, Column],
    keep: ExitStack | None = None,
) -> DataFrame:
    """Fill each product's missing days with zero demand.

    The sparse totals are range-partitioned by product, so the dense output is sorted without another shuffle.
    Each product's description is shuffled only once, in a null-date row that sorts before its dated rows.
    """
    spark = products.days.sparkSession
    product_days = products.days.select(*PRODUCT_DAY, "demand")
    num_partitions = max(
        get_shuffle_partitions(spark), partitions_for(spark, product_days.count())
    )
    partitioned = product_days.unionByName(
        _product_descriptions(products), allowMissingColumns=True
    ).repartitionByRange(num_partitions, "stock_code")
    product_window = Window.partitionBy("stock_code").orderBy("demand_date")
    description = F.first("description").over(
        product_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sparse_demand = partitioned.select(
        "demand_date", "stock_code", description.alias("description"), "demand"
    ).dropna(subset=PRODUCT_DAY)
    if keep is not None:
        # Unlike a checkpoint, a cache preserves the range partitioning and sort order.
        sparse_demand = keep.enter_context(
            cached(sparse_demand, StorageLevel.DISK_ONLY)
        )
    return fill_missing_days(
        sparse_demand, ["stock_code"], "demand_date", ["demand"], date_bounds
    )


def build_dense_demand(
    products: ProductSales,
    first_day: date | None = None,
    last_day: date | None = None,
    keep: ExitStack | None = None,
) -> DataFrame:
    """Build zero-filled daily demand for every product sold within a date range.

    The range defaults to the first and last sale dates. Pass ``keep`` if the result will be reused:
    the sparse daily totals are then shuffled once and cached on disk until the stack is closed.
    """
    demand_date = F.col("demand_date")
    sparse_demand = products.days.filter(
        demand_date.between(first_day or demand_date, last_day or demand_date)
    )
    min_date, max_date = date_range(sparse_demand, demand_date)
    return _zero_fill_demand(
        products._replace(days=sparse_demand),
        (F.lit(first_day or min_date), F.lit(last_day or max_date)),
        keep,
    )


def build_demand_for_products(
    sales: DataFrame, stock_codes: Sequence[str], has_copies: bool = False
) -> DataFrame:
    """Build dense demand for the given products over the full sales date range. Unsold products get all zeros.

    Other products' lines are nulled out except for the date, so one scan yields both the demand and the date
    range, and partial aggregation collapses those lines before any shuffle.
    """
    raw_codes = create_literal_df(
        sales.sparkSession, [{"code": code} for code in stock_codes], "code string"
    )
    codes = raw_codes.select(normalise_code("code").alias("stock_code"))
    is_requested = F.col("stock_code").isin([row.stock_code for row in codes.collect()])
    masked_columns = {name: F.when(is_requested, F.col(name)) for name in sales.columns}
    masked_columns["invoice_date"] = F.coalesce(
        masked_columns["invoice_date"], to_date("invoice_date").cast("timestamp_ntz")
    )
    lines = sales.withColumns(masked_columns)
    products, (sales_days,) = _aggregate_in_one_pass(
        lines.distinct() if has_copies else lines, ["demand_date"]
    )
    min_date, max_date = date_range(sales_days, F.col("demand_date"))
    # Add a placeholder row on the first date so that requested products with no sales still get a series.
    placeholder_rows = codes.withColumn("demand_date", min_date)
    product_days = products.days.unionByName(
        placeholder_rows, allowMissingColumns=True
    ).dropna(subset=["demand_date"])
    requested_products = ProductSales(
        product_days.groupBy(*PRODUCT_DAY).agg(total("demand").alias("demand")),
        products.variants.unionByName(codes, allowMissingColumns=True),
    )
    return _zero_fill_demand(requested_products, (min_date, max_date)).select(
        *PRODUCT_DAY, "description", "demand"
    )


def compute_eligibility(
    products: ProductSales, min_active_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Summarise each product's sales history and flag it ``eligible`` if it sold on at least ``min_active_days`` days."""
    history = products.days.groupBy("stock_code").agg(
        F.min("demand_date").alias("first_date"),
        F.max("demand_date").alias("last_date"),
        F.count("demand_date").alias("active_days"),
        F.sum("demand").alias("total_demand"),
        F.sum("transactions").alias("transaction_count"),
    )
    return (
        _product_descriptions(products)
        .join(history, "stock_code")
        .withColumn("eligible", F.col("active_days") >= min_active_days)
    )
