"""Inventory planning from the production forecast: stock levels, stockout risk and reorders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numeric import array_sum, snap_to_zero
from tillcast.functions.stock import risk_rank
from tillcast.models.hybrid import OK, HybridForecaster, fit_statuses
from tillcast.operators import inventory, product_sales, series, validation
from tillcast.operators.inventory import STOCK_LEVEL_COLUMNS
from tillcast.operators.predictions import filter_by_models
from tillcast.plans.inputs import read_additive_forecaster, read_ledger
from tillcast.session import cached, checkpoint, run_concurrently
from tillcast.settings import (
    HORIZON_DAYS,
    PRODUCTION_MODEL,
    DEFAULT_STOCK_POLICY,
    TRAINING_CUTOFF,
    StockPolicy,
)
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import read_table

PLAN_COLUMNS = (
    "stock_code",
    "description",
    "horizon_days",
    "total_forecast",
    "daily_mean",
    "daily_std",
    *STOCK_LEVEL_COLUMNS,
)
RISK_COLUMNS = (
    "stock_code",
    "description",
    "risk_level",
    "surge_factor",
    "variation",
    "safety_stock",
    "reorder_point",
)
RECOMMENDATIONS_SCHEMA = (
    "stock_code string, description string, horizon_days bigint, total_forecast double, daily_mean double, "
    "daily_std double, safety_stock bigint, reorder_point bigint, order_up_to bigint, lead_days int, "
    "service_level double"
)
RISK_SCHEMA = (
    "stock_code string, description string, risk_level string, surge_factor double, variation double, "
    "safety_stock bigint, reorder_point bigint"
)


def read_forecast_profile(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return inventory.forecast_profile(
        filter_by_models(read_table(spark, data_dir, "holdout_predictions"), model)
    )


def build_inventory_plan(
    profile: DataFrame, data_dir: str, cutoff: date, policy: StockPolicy
) -> DataFrame:
    """Enrich a forecast profile with each product's demand history, stock levels and stockout risk."""
    history = read_table(profile.sparkSession, data_dir, "demand_history")
    stock_levels = inventory.with_stock_levels(
        inventory.with_product_history(profile, history, cutoff), policy
    )
    return inventory.with_stockout_risk(stock_levels)


def publish_plan(outputs: OutputFolder, plan: DataFrame, policy: StockPolicy) -> None:
    """Write ``inventory_recommendations``, largest forecast first, and ``stockout_risk``, most severe first."""
    recommendations = plan.select(
        *PLAN_COLUMNS,
        F.lit(policy.lead_days).alias("lead_days"),
        F.lit(policy.service_level).alias("service_level"),
    ).orderBy(F.desc("total_forecast"), "stock_code")
    risks = plan.select(*RISK_COLUMNS).orderBy(
        risk_rank(F.col("risk_level")), "stock_code"
    )
    run_concurrently(
        outputs.spark,
        lambda: outputs.write_csv("inventory_recommendations", recommendations),
        lambda: outputs.write_csv("stockout_risk", risks),
    )


def inventory_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
    model: str = PRODUCTION_MODEL,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Compute each product's safety stock, reorder point and order-up-to level from a forecast.

    Writes the recommendations and the stockout risk table as CSV.
    """
    plan = checkpoint(
        build_inventory_plan(
            read_forecast_profile(spark, data_dir, model), data_dir, cutoff, policy
        )
    )
    publish_plan(OutputFolder.at(spark, output_dir), plan, policy)
    return plan.select(*PLAN_COLUMNS)


def read_inventory_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Join the stored recommendations with their stockout risk. Return no rows if either table is missing."""
    outputs = OutputFolder(spark, output_dir)
    recommendations = outputs.read_csv(
        "inventory_recommendations", RECOMMENDATIONS_SCHEMA
    )
    risks = outputs.read_csv("stockout_risk", RISK_SCHEMA).drop(
        "description", *STOCK_LEVEL_COLUMNS
    )
    risk_counts = F.broadcast(
        risks.groupBy("risk_level").agg(F.count("*").alias("risk_products"))
    )
    return recommendations.join(
        risks.join(risk_counts, "risk_level"), "stock_code"
    ).select(
        "stock_code",
        "description",
        "horizon_days",
        snap_to_zero("total_forecast").alias("total_forecast"),
        *STOCK_LEVEL_COLUMNS,
        "surge_factor",
        "variation",
        "risk_level",
        "risk_products",
    )


def stored_inventory_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run inventory planning, then read the stored recommendations and stockout risks as a single report."""
    outputs = OutputFolder.at(spark, output_dir)
    inventory_plan(spark, data_dir, outputs.path)
    return read_inventory_report(spark, outputs.path)


def _compute_holdout_rmse(forecast: DataFrame) -> DataFrame:
    """Compute per-product RMSE for the forecast and the naive ``last_value`` baseline; null without actuals."""
    rmse_columns = (
        F.sqrt(
            F.avg(F.pow(F.col("actual_demand") - F.col(prediction_column), 2))
        ).alias(name)
        for name, prediction_column in (
            ("holdout_rmse", "predicted_demand"),
            ("naive_rmse", "last_value"),
        )
    )
    return forecast.groupBy("stock_code", "history_mean").agg(*rmse_columns)


def invoices_to_inventory_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = TRAINING_CUTOFF,
    horizon: int = HORIZON_DAYS,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
) -> DataFrame:
    """Run the pipeline from raw invoice lines to the production forecast, stock levels and risk per eligible product.

    Writes ``daily_forecasts`` with components, bounds and actuals, ``unplanned_products`` with the exclusion
    reason, and the recommendations and stockout risk CSVs. A rerun recomputes everything from the raw invoice lines.
    """
    outputs = OutputFolder.at(spark, output_dir)
    sales, _ = product_sales.clean_and_aggregate(*read_ledger(spark, data_dir))
    products = checkpoint(product_sales.compute_eligibility(sales))
    demand = product_sales.build_dense_demand(sales)
    validation.require_sound_demand(demand)

    hybrid = HybridForecaster(read_additive_forecaster(spark, data_dir))
    eligible = demand.join(products.filter("eligible"), "stock_code", "left_semi")
    with cached(
        series.with_horizon_targets(series.pack_series(eligible, cutoff), horizon)
    ) as packed:
        history_stats = packed.select(
            "stock_code",
            F.try_divide(array_sum(F.col("history.demand")), F.size("history")).alias(
                "history_mean"
            ),
            F.try_element_at("history.demand", F.lit(-1)).alias("last_value"),
        )
        fitted = hybrid.fit(packed, cutoff)
        models, checkpointed_stats = run_concurrently(
            spark, lambda: checkpoint(fitted), lambda: checkpoint(history_stats)
        )

    ineligible = products.filter(~F.col("eligible")).select(
        "stock_code", F.lit("not_eligible").alias("status")
    )
    unfitted = fit_statuses(models, hybrid.min_rows()).filter(F.col("status") != OK)
    forecast, _ = run_concurrently(
        spark,
        lambda: outputs.write_table("daily_forecasts", hybrid.predict(models)),
        lambda: outputs.write_table(
            "unplanned_products",
            unfitted.unionByName(ineligible, allowMissingColumns=True),
        ),
    )
    error_metrics = _compute_holdout_rmse(
        forecast.join(checkpointed_stats, "stock_code")
    )
    profile = (
        inventory.forecast_profile(forecast)
        .join(error_metrics, "stock_code")
        .join(products, "stock_code")
    )
    plan = checkpoint(
        inventory.with_stockout_risk(inventory.with_stock_levels(profile, policy))
    )
    publish_plan(outputs, plan, policy)
    metric_columns = (
        "history_mean",
        "total_forecast",
        "daily_mean",
        "daily_std",
        *STOCK_LEVEL_COLUMNS,
    )
    return plan.select(
        "stock_code",
        "description",
        *metric_columns,
        "risk_level",
        "holdout_rmse",
        "naive_rmse",
    )


def stockout_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = PRODUCTION_MODEL,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Classify each product's stockout risk by its forecast's variability and increase over historical demand."""
    return build_inventory_plan(
        read_forecast_profile(spark, data_dir, model),
        data_dir,
        cutoff,
        DEFAULT_STOCK_POLICY,
    ).select(
        "stock_code",
        *(snap_to_zero(name).alias(name) for name in ("daily_mean", "history_mean")),
        "surge_factor",
        "variation",
        "risk_level",
    )


def stockout_risk_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
    model: str = PRODUCTION_MODEL,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Count the products at each stockout risk level, and sum their safety stock and reorder points."""
    return inventory.risk_summary(
        build_inventory_plan(
            read_forecast_profile(spark, data_dir, model), data_dir, cutoff, policy
        )
    )


def reorder_decisions(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
    model: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Compare each product's latest stock count with its reorder point, and compute the order quantity."""
    stock_levels = inventory.with_stock_levels(
        read_forecast_profile(spark, data_dir, model), policy
    )
    return inventory.decide_reorders(
        stock_levels, read_table(spark, data_dir, "stock_counts")
    )


def inventory_policy_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    lead_days: Sequence[int] = (1, 7, 14, 30),
    service_pcts: Sequence[int] = (80, 85, 90, 95, 98, 99),
    review_days: Sequence[int] = (7, 14, 30),
    model: str = PRODUCTION_MODEL,
) -> DataFrame:
    """Show every product's stock levels under other lead times, service levels and review periods."""
    return inventory.policy_grid(
        read_forecast_profile(spark, data_dir, model),
        lead_days,
        service_pcts,
        review_days,
    )
