"""Customer recency, frequency and monetary (RFM) metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.dates import elapsed_days
from tillcast.functions.numeric import percent, ratio_or_zero, total
from tillcast.operators.cleaning import revenue
from tillcast.operators.kpis import filter_dated_sales
from tillcast.session import checkpoint
from tillcast.settings import CHURN_AFTER_DAYS

RFM_MEASURES = ("recency", "frequency", "monetary")


def compute_rfm(
    sales: DataFrame, churn_after_days: int = CHURN_AFTER_DAYS
) -> DataFrame:
    """Compute RFM metrics, average order value and a churn flag for each non-null customer ID.

    Recency is counted in whole 24-hour periods up to one day after the latest sale, including guest
    sales. Sales are pre-aggregated by invoice to limit skew from large accounts.
    """
    by_order = filter_dated_sales(sales).groupBy("customer_id", "invoice")
    orders = by_order.agg(
        F.sum(revenue()).alias("value"), F.max("invoice_date").alias("time")
    )
    aggregates = (
        F.max("time").alias("last_time"),
        F.count("invoice").alias("frequency"),
        total("value").alias("monetary"),
    )
    customer_totals = checkpoint(orders.groupBy("customer_id").agg(*aggregates))
    latest_sale_time = customer_totals.agg(F.max("last_time")).scalar()
    customers = customer_totals.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        (elapsed_days(F.col("last_time"), latest_sale_time) + 1).alias("recency"),
        "frequency",
        "monetary",
        ratio_or_zero(F.col("monetary"), F.col("frequency")).alias("avg_order_value"),
    )
    return customers.withColumn(
        "churn", (F.col("recency") > churn_after_days).cast("int")
    )


def _customer_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("customers"),
        F.count_if(F.col("churn") == 1).alias("churned_customers"),
    ]


def _rfm_mean_aggregates() -> list[Column]:
    return [F.avg(measure).alias(f"mean_{measure}") for measure in RFM_MEASURES]


def headline(customers: DataFrame) -> DataFrame:
    return customers.agg(
        *_customer_count_aggregates(),
        F.count_if(F.col("churn") == 0).alias("active_customers"),
        percent(F.sum("churn"), F.count("*")).alias("churn_pct"),
        *_rfm_mean_aggregates(),
    )


def describe_segments(segments: DataFrame) -> DataFrame:
    return segments.groupBy("cluster").agg(
        *_customer_count_aggregates(), *_rfm_mean_aggregates()
    )


def filter_by_id_substring(customers: DataFrame, substring: str) -> DataFrame:
    """Return the customers whose ID contains ``substring``. A blank string matches all customers."""
    return customers.filter(
        F.col("customer_id").cast("string").contains(substring.strip())
    )
