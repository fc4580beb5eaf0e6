"""Product selection from a daily demand table, by forecast eligibility and total demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.text import short_description
from tillcast.operators.daily_demand import repartition_by_product
from tillcast.operators.ranking import top_k
from tillcast.settings import MIN_ACTIVE_DAYS, ProductScope


def active_days() -> Column:
    """Return an aggregate expression that counts a product's days with positive demand."""
    # Avoid count_if: Spark splits an aggregation that uses it, then repeats its other results in every later filter.
    return F.count(F.when(F.col("demand") > 0, True))


def filter_eligible_products(
    demand: DataFrame,
    min_active_days: int = MIN_ACTIVE_DAYS,
    days: Column | None = None,
) -> DataFrame:
    """Return the daily rows of products with at least ``min_active_days`` active days, partitioned by product.

    ``days`` is the aggregate that counts active days; by default, those with positive demand.
    """
    day_count = (active_days() if days is None else days).over(
        Window.partitionBy("stock_code")
    )
    return (
        repartition_by_product(demand)
        .withColumn("eligible", day_count >= min_active_days)
        .filter("eligible")
        .drop("eligible")
    )


def aggregate_with_description(demand: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each product's latest ``description`` and the given aggregates, which must be sums or counts.

    Aggregating a string column forces a sort-based aggregation, so rows are pre-aggregated by description.
    """
    description_totals = demand.groupBy("stock_code", "description").agg(
        F.max("demand_date").alias("last_date"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return description_totals.groupBy("stock_code").agg(
        F.max_by("description", "last_date").alias("description"),
        *(F.sum(name).alias(name) for name in aggregates)
    )


def _activity_aggregates() -> dict[str, Column]:
    return {"active_days": active_days(), "total_demand": F.sum("demand")}


def _top_by_demand(products: DataFrame, limit: int, min_active_days: int) -> DataFrame:
    return top_k(
        products.filter(F.col("active_days") >= min_active_days),
        limit,
        [F.desc("total_demand"), "stock_code"],
    )


def top_eligible(
    demand: DataFrame, limit: int, min_active_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Return the eligible products with the highest total demand, labelled with their latest description."""
    label = short_description("description").alias("short_description")
    products = aggregate_with_description(demand, **_activity_aggregates()).select(
        "stock_code", label, *_activity_aggregates()
    )
    return _top_by_demand(products, limit, min_active_days)


def filter_selected_products(demand: DataFrame, scope: ProductScope) -> DataFrame:
    """Filter daily rows to the scope's stock codes and top products. Return all rows if neither is set."""
    if scope.stock_codes:
        demand = demand.filter(F.col("stock_code").isin(*scope.stock_codes))
    if scope.top_products is None:
        return demand
    products = demand.groupBy("stock_code").agg(
        *(expr.alias(name) for name, expr in _activity_aggregates().items())
    )
    return demand.join(
        _top_by_demand(products, scope.top_products, scope.min_active_days),
        "stock_code",
        "left_semi",
    )


def filter_to_scope(demand: DataFrame, scope: ProductScope) -> DataFrame:
    """Return the daily rows of the products in ``scope``, partitioned by product."""
    selected_df = filter_selected_products(demand, scope)
    return (
        filter_eligible_products(selected_df, scope.min_active_days)
        if scope.min_active_days
        else repartition_by_product(selected_df)
    )
