"""Streaming jobs for demand drift monitoring and reorder alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import week_number
from tillcast.operators import drift, inventory
from tillcast.plans.inventory import read_forecast_profile
from tillcast.settings import (
    MONITORING_PERIODS,
    PRODUCTION_MODEL,
    DEFAULT_STOCK_POLICY,
    MonitoringPeriods,
    StockPolicy,
)
from tillcast.sources.incremental import DeduplicatedTable
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import read_stream
from tillcast.streaming.runner import process_new_input

WEEKLY_DRIFT_SCHEMA = "week_start date, current_rows bigint, current_mean double, drift_score double, drift_detected boolean"
REORDER_ALERTS_SCHEMA = (
    "count_id bigint, stock_code string, counted_at timestamp_ntz, on_hand bigint, "
    "reorder_point bigint, order_quantity bigint"
)


def _score_weekly_drift(
    counts_df: DataFrame, periods: MonitoringPeriods, threshold: float
) -> DataFrame:
    """Score each week's value counts against those of the reference period, whose ``week_no`` is null."""
    last_week = (periods.current_end - periods.current_start) // timedelta(weeks=1) + 1
    is_reference = F.col("week_no").isNull()
    weeks = F.when(is_reference, F.sequence(F.lit(1), F.lit(last_week))).otherwise(
        F.array("week_no")
    )
    weekly_counts_df = (
        counts_df.withColumn("week", F.explode(weeks))
        .groupBy("week", F.col("demand").cast("double").alias("value"))
        .agg(
            F.sum(F.when(is_reference, F.col("count")).otherwise(0)).alias(
                "reference_rows"
            ),
            F.sum(F.when(is_reference, 0).otherwise(F.col("count"))).alias(
                "current_rows"
            ),
        )
    )
    week_start = F.date_add(
        F.lit(periods.current_start), 7 * (F.col("week") - 1)
    ).alias("week_start")
    scores_df = drift.score_drift(weekly_counts_df, "week", threshold).filter(
        F.col("current_rows") > 0
    )
    return scores_df.select(
        week_start, "current_rows", "current_mean", "drift_score", "drift_detected"
    )


def stream_weekly_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: MonitoringPeriods = MONITORING_PERIODS,
    threshold: float = drift.DRIFT_THRESHOLD,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a ``weekly_drift`` report of each week's demand drift relative to the reference period.

    The streaming state holds one count per week and integer demand value. It does not grow with the
    number of products, so no watermark is needed and late rows are always included.
    """
    outputs = OutputFolder.at(spark, output_dir)
    outputs.pin_settings(
        "weekly_drift_settings", {"periods": periods, "threshold": threshold}
    )
    demand_df = drift.filter_to_periods(
        read_stream(spark, data_dir, "demand_history", files_per_batch), periods
    )
    week = F.when(
        F.col("period_name") == drift.CURRENT,
        week_number("demand_date", F.lit(periods.current_start)),
    )

    def overwrite_report(counts_df: DataFrame, batch_no: int) -> None:
        outputs.write_table(
            "weekly_drift", _score_weekly_drift(counts_df, periods, threshold)
        )

    value_counts_df = demand_df.groupBy(week.alias("week_no"), "demand").count()
    process_new_input(
        value_counts_df,
        outputs,
        "weekly_drift",
        overwrite_report,
        output_mode="complete",
    )
    return outputs.read_table("weekly_drift", WEEKLY_DRIFT_SCHEMA)


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    policy: StockPolicy = DEFAULT_STOCK_POLICY,
    model: str = PRODUCTION_MODEL,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append an alert to ``reorder_alerts`` for each incoming stock count below its product's reorder point.

    Stock levels are computed from the stored forecast once per run. Redelivered counts do not produce
    duplicate alerts.
    """
    outputs = OutputFolder.at(spark, output_dir)
    alerts_table = DeduplicatedTable(
        outputs, "reorder_alerts", REORDER_ALERTS_SCHEMA, "counted_at", ["count_id"]
    )
    stock_plan_df = inventory.with_stock_levels(
        read_forecast_profile(spark, data_dir, model), policy
    )
    levels_df = outputs.write_table(
        "reorder_levels",
        stock_plan_df.select("stock_code", *inventory.STOCK_LEVEL_COLUMNS),
    )

    def append_alerts(counts_df: DataFrame, batch_no: int) -> None:
        alerts_table.append(batch_no, inventory.reorder_alerts(counts_df, levels_df))

    process_new_input(
        read_stream(spark, data_dir, "stock_counts", files_per_batch),
        outputs,
        alerts_table.name,
        append_alerts,
    )
    return alerts_table.read()
