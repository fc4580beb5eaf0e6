"""Revenue, order and customer KPIs computed from cleaned sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName
from tillcast.functions.dates import to_date, format_year_month, month_start
from tillcast.functions.numeric import null_to_zero, ratio_or_zero, total
from tillcast.functions.text import short_description
from tillcast.operators.cleaning import most_frequent_descriptions, revenue
from tillcast.operators.ranking import top_k
from tillcast.session import checkpoint
from tillcast.settings import SalesSelection

ALL = "ALL"

# Maps each distinct-count metric to the ID column it counts.
COUNTED_IDS = {"orders": "invoice", "customers": "customer_id"}

# HyperLogLog sketches with 2**14 registers have about 0.8% error and are nearly exact at low cardinality.
SKETCH_PRECISION = 14


def filter_dated_sales(sales_df: DataFrame) -> DataFrame:
    return sales_df.filter(F.col("invoice_date").isNotNull())


def select_sales(sales_df: DataFrame, selection: SalesSelection) -> DataFrame:
    if selection.countries is not None:
        sales_df = sales_df.filter(F.col("country").isin(list(selection.countries)))
    if selection.first_day:
        sales_df = sales_df.filter(F.col("invoice_date") >= F.lit(selection.first_day))
    if selection.last_day:
        sales_df = sales_df.filter(
            F.col("invoice_date") < F.date_add(F.lit(selection.last_day), 1)
        )
    return sales_df


def _aggregate_totals(sales_df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    return sales_df.groupBy(*keys).agg(
        F.count("*").alias("line_count"),
        F.sum(revenue()).alias("revenue"),
        F.min("invoice_date").alias("first_time"),
        F.max("invoice_date").alias("last_time"),
    )


def _pre_aggregate(
    sales_df: DataFrame, keys: Sequence[ColumnOrName]
) -> tuple[DataFrame, list[str]]:
    """Pre-aggregate sales into per-group totals and distinct invoice and customer IDs.

    The two are computed separately because duplicate lines cannot affect the distinct IDs, so Spark
    can read those from the input before deduplication. An invoice's lines are still co-located there
    and are partially aggregated before the next shuffle.
    """
    totals_df = _aggregate_totals(sales_df, keys)
    key_cols = totals_df.columns[: len(keys)]
    id_cols = [name for name in COUNTED_IDS.values() if name not in key_cols]
    return (
        totals_df.unionByName(
            sales_df.select(*keys, *id_cols).distinct(), allowMissingColumns=True
        ),
        key_cols,
    )


def _distinct_counts() -> list[Column]:
    return [
        F.count_distinct(column).alias(name) for name, column in COUNTED_IDS.items()
    ]


def _kpi_aggregates() -> list[Column]:
    return [
        total("line_count").alias("line_count"),
        total("revenue").alias("revenue"),
        *_distinct_counts(),
        ratio_or_zero(total("revenue"), F.count_distinct("invoice")).alias(
            "avg_order_value"
        ),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def compute_sales_kpis(sales_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute line count, revenue, orders, customers, average order value and time range, per group or overall.

    Counts are exact. Guest purchases count towards revenue and orders, but not customers.
    """
    pre_aggregated_df, key_cols = _pre_aggregate(sales_df, keys)
    return pre_aggregated_df.groupBy(*key_cols).agg(*_kpi_aggregates())


def compute_monthly_kpis(sales_df: DataFrame) -> DataFrame:
    monthly_df = compute_sales_kpis(
        filter_dated_sales(sales_df), month_start("invoice_date").alias("month_start")
    )
    return monthly_df.drop("first_time", "last_time")


def build_kpi_overview(sales_df: DataFrame) -> DataFrame:
    """Build a single row of overall KPIs, with revenue by month in ``monthly_revenue``."""
    monthly_df = _aggregate_totals(
        filter_dated_sales(sales_df), [month_start("invoice_date").alias("month_start")]
    )
    month_struct = F.struct("month_start", null_to_zero("revenue").alias("revenue"))
    distinct_counts_df = (
        filter_dated_sales(sales_df)
        .select(*COUNTED_IDS.values())
        .distinct()
        .agg(*_distinct_counts())
    )
    return monthly_df.unionByName(distinct_counts_df, allowMissingColumns=True).agg(
        total("line_count").alias("line_count"),
        total("revenue").alias("revenue"),
        *(F.max(name).alias(name) for name in COUNTED_IDS),
        ratio_or_zero(total("revenue"), F.max("orders")).alias("avg_order_value"),
        to_date(F.min("first_time")).alias("first_date"),
        to_date(F.max("last_time")).alias("last_date"),
        F.sort_array(
            F.collect_list(F.when(F.col("month_start").isNotNull(), month_struct))
        ).alias("monthly_revenue"),
    )


def country_month_cube(sales_df: DataFrame) -> DataFrame:
    """Compute KPIs by country and month, by country, by month and overall, with the aggregation level in ``grain``."""
    valid_df = filter_dated_sales(sales_df).filter(F.col("country").isNotNull())
    pre_aggregated_df, key_cols = _pre_aggregate(
        valid_df, ["country", month_start("invoice_date").alias("month")]
    )
    grain = F.get(
        F.lit(["country_month", "country", "month", "total"]),
        F.grouping_id().cast("int"),
    )
    return (
        pre_aggregated_df.cube(*key_cols)
        .agg(grain.alias("grain"), *_kpi_aggregates())
        .select(
            "grain",
            F.coalesce("country", F.lit(ALL)).alias("country"),
            F.coalesce(format_year_month("month"), F.lit(ALL)).alias("sale_month"),
            "revenue",
            "orders",
            "customers",
            "avg_order_value",
        )
    )


def _revenue_sort_order(*tie_breakers: str) -> list[ColumnOrName]:
    """Return sort keys for descending revenue, rounded to cents so floating-point summation order cannot break ties."""
    return [F.round("revenue", 2).desc(), *tie_breakers]


def top_countries(sales_df: DataFrame, limit: int) -> DataFrame:
    valid_df = filter_dated_sales(sales_df).filter(F.col("country").isNotNull())
    return top_k(
        valid_df.groupBy("country").agg(total(revenue()).alias("revenue")),
        limit,
        _revenue_sort_order("country"),
    )


def top_products(sales_df: DataFrame, limit: int) -> DataFrame:
    """Return the top (stock code, description) pairs by revenue, with units and order counts.

    Null descriptions are filled with the product's most frequent one. Distinct order counts are
    expensive, so they are computed only for the top products.
    """
    has_date = F.col("invoice_date").isNotNull()
    variants_df = checkpoint(
        sales_df.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(has_date).alias("dated_lines"),
            total(F.when(has_date, revenue())).alias("revenue"),
            total(F.when(has_date, F.col("quantity"))).alias("units"),
        )
    )
    dated_df = variants_df.filter(F.col("dated_lines") > 0).withColumn(
        "undescribed", F.col("description").isNull()
    )
    imputed_df = dated_df.filter("undescribed").join(
        most_frequent_descriptions(variants_df), "stock_code"
    )
    product_totals_df = (
        dated_df.filter(~F.col("undescribed"))
        .unionByName(
            imputed_df.withColumn("description", F.col("usual_description")).select(
                *dated_df.columns
            )
        )
        .groupBy("stock_code", "description")
        .agg(
            *(F.sum(name).alias(name) for name in ("revenue", "units")),
            F.max("undescribed").alias("undescribed"),
        )
    )
    # Safe to broadcast: at most ``limit`` rows.
    top_df = F.broadcast(
        checkpoint(
            top_k(
                product_totals_df,
                limit,
                _revenue_sort_order("stock_code", "description"),
            )
        )
    )
    invoices_df = (
        filter_dated_sales(sales_df)
        .select("stock_code", F.col("description").alias("keyed_as"), "invoice")
        .distinct()
        .join(top_df, "stock_code", "left_semi")
        .join(top_df, "stock_code")
        .filter(F.coalesce(F.col("keyed_as") == F.col("description"), "undescribed"))
    )
    order_counts_df = invoices_df.groupBy("place").agg(
        F.count_distinct("invoice").alias("orders")
    )
    label = F.concat_ws(" \N{EM DASH} ", "stock_code", short_description("description"))
    return order_counts_df.join(top_df, "place").select(
        "place",
        "stock_code",
        "description",
        label.alias("product_label"),
        "revenue",
        "units",
        "orders",
    )


def estimate_distinct_counts(sales_df: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct order and customer counts in a single scan.

    Only fixed-size HyperLogLog sketches are shuffled, and the cumulative union processes one row per month.
    """
    # Hash the IDs because a sketch would ignore an empty invoice number.
    hashed_ids = {
        name: F.when(F.col(column).isNotNull(), F.xxhash64(column))
        for name, column in COUNTED_IDS.items()
    }
    by_month = filter_dated_sales(sales_df).groupBy(
        month_start("invoice_date").alias("month_start")
    )
    sketches_df = by_month.agg(
        *(
            F.hll_sketch_agg(value, SKETCH_PRECISION).alias(name)
            for name, value in hashed_ids.items()
        )
    )
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches_df.select(
        "month_start",
        *(F.hll_sketch_estimate(name).alias(name) for name in hashed_ids),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in hashed_ids
        ),
    )
