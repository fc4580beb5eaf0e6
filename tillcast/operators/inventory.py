"""Stock levels, stockout risk and reorder decisions derived from a demand forecast."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions import stock
from tillcast.functions.numeric import clip_negative, snap_to_zero
from tillcast.operators.catalogue import aggregate_with_description
from tillcast.operators.joins import salted_lookup_join
from tillcast.operators.predictions import usable
from tillcast.settings import UNKNOWN_PRODUCT, StockPolicy

STOCK_LEVEL_COLUMNS = ("safety_stock", "reorder_point", "order_up_to")


def forecast_profile(forecast_df: DataFrame) -> DataFrame:
    """Summarize one model's forecast per product: horizon, total, daily mean and population standard deviation."""
    units = clip_negative("predicted_demand")
    return (
        usable(forecast_df)
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("horizon_days"),
            F.sum(units).alias("total_forecast"),
            F.avg(units).alias("daily_mean"),
            F.stddev_pop(units).alias("daily_std"),
        )
    )


def with_product_history(
    profile_df: DataFrame, demand_df: DataFrame, cutoff: date
) -> DataFrame:
    """Add the latest ``description`` and ``history_mean``, which falls back to the forecast mean for new products."""
    past_demand = F.when(F.col("demand_date") <= cutoff, F.col("demand").cast("double"))
    history_df = aggregate_with_description(
        demand_df, past_units=F.sum(past_demand), past_days=F.count(past_demand)
    )
    return profile_df.join(history_df, "stock_code", "left").select(
        *profile_df.columns,
        F.coalesce("description", F.lit(UNKNOWN_PRODUCT)).alias("description"),
        F.coalesce(F.try_divide("past_units", "past_days"), "daily_mean").alias(
            "history_mean"
        ),
    )


def _with_levels(
    profile_df: DataFrame, lead_days: Column, z: Column, review_days: Column
) -> DataFrame:
    daily_mean = F.col("daily_mean")
    safety_stock = F.col("safety_stock")
    return profile_df.withColumn(
        "safety_stock", stock.safety_stock(F.col("daily_std"), lead_days, z)
    ).withColumns(
        {
            "reorder_point": stock.required_stock(lead_days, daily_mean, safety_stock),
            "order_up_to": stock.required_stock(
                lead_days + review_days, daily_mean, safety_stock
            ),
        }
    )


def with_stock_levels(profile_df: DataFrame, policy: StockPolicy) -> DataFrame:
    """Add safety stock, reorder point and order-up-to level, in whole units."""
    z = stock.z_score(policy.service_level)
    return _with_levels(
        profile_df, F.lit(policy.lead_days), F.lit(z), F.lit(policy.review_days)
    )


def policy_grid(
    profile_df: DataFrame,
    lead_days: Sequence[int],
    service_pcts: Sequence[int],
    review_days: Sequence[int],
) -> DataFrame:
    """Compute each product's stock levels for every combination of lead time, service level and review period."""
    for service_pct in service_pcts:
        StockPolicy(min(lead_days), service_pct / 100, min(review_days))
    service_levels = F.arrays_zip(
        F.lit(list(service_pcts)).alias("service_pct"),
        F.lit([stock.z_score(service_pct / 100) for service_pct in service_pcts]).alias(
            "z"
        ),
    )
    grid_df = (
        profile_df.withColumn("lead_days", F.explode(F.lit(list(lead_days))))
        .select("*", F.inline(service_levels))
        .withColumn("review_days", F.explode(F.lit(list(review_days))))
    )
    levels_df = _with_levels(
        grid_df, F.col("lead_days"), F.col("z"), F.col("review_days")
    )
    return levels_df.select(
        "stock_code", "lead_days", "service_pct", "review_days", *STOCK_LEVEL_COLUMNS
    )


def with_stockout_risk(profile_df: DataFrame) -> DataFrame:
    """Add the surge factor relative to history, the forecast's coefficient of variation and the risk level."""
    daily_mean = snap_to_zero("daily_mean")
    surge_factor = stock.surge_factor(daily_mean, snap_to_zero("history_mean"))
    variation = stock.variation(daily_mean, snap_to_zero("daily_std"))
    return profile_df.withColumns(
        {"surge_factor": surge_factor, "variation": variation}
    ).withColumn(
        "risk_level", stock.risk_level(F.col("surge_factor"), F.col("variation"))
    )


def risk_summary(plan_df: DataFrame) -> DataFrame:
    return plan_df.groupBy("risk_level").agg(
        F.count("*").alias("products"),
        F.sum("safety_stock").alias("total_safety_stock"),
        F.sum("reorder_point").alias("total_reorder_point"),
    )


def get_latest_stock_counts(stock_counts_df: DataFrame) -> DataFrame:
    """Return the latest non-null stock count per product. Partial aggregation deduplicates before the shuffle."""
    latest = F.max(F.struct("counted_at", "count_id", "on_hand"))
    return (
        stock_counts_df.filter(F.col("on_hand").isNotNull())
        .groupBy("stock_code")
        .agg(
            latest["on_hand"].alias("on_hand"), latest["counted_at"].alias("counted_at")
        )
    )


def _needs_order() -> Column:
    return F.col("on_hand") < F.col("reorder_point")


def _order_quantity() -> Column:
    return F.col("order_up_to") - F.col("on_hand")


def decide_reorders(levels_df: DataFrame, stock_counts_df: DataFrame) -> DataFrame:
    """Classify each planned product as REORDER (with an order quantity), HEALTHY (with buffer units) or NO_COUNT."""
    needs_order = _needs_order()
    return levels_df.join(
        get_latest_stock_counts(stock_counts_df), "stock_code", "left"
    ).select(
        "stock_code",
        *STOCK_LEVEL_COLUMNS,
        "on_hand",
        "counted_at",
        F.when(needs_order, "REORDER")
        .when(~needs_order, "HEALTHY")
        .otherwise("NO_COUNT")
        .alias("action"),
        F.when(needs_order, _order_quantity())
        .when(~needs_order, 0)
        .alias("order_quantity"),
        F.when(needs_order, 0)
        .otherwise(F.col("on_hand") - F.col("reorder_point"))
        .alias("buffer_units"),
    )


def reorder_alerts(stock_counts_df: DataFrame, levels_df: DataFrame) -> DataFrame:
    """Return one alert for each distinct stock count below its product's reorder point."""
    valid_counts_df = stock_counts_df.filter(F.col("on_hand").isNotNull()).distinct()
    return (
        salted_lookup_join(
            valid_counts_df,
            levels_df,
            "stock_code",
            spread_by=["count_id"],
            how="inner",
        )
        .filter(_needs_order())
        .withColumn("order_quantity", _order_quantity())
        .select(
            "count_id",
            "stock_code",
            "counted_at",
            "on_hand",
            "reorder_point",
            "order_quantity",
        )
    )
