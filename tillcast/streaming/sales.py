"""Streaming jobs that clean invoice lines and incrementally update daily demand.

Lines can arrive weeks late and duplicates can arrive months apart, so no watermark would be safe. New
lines are deduplicated against stored lines for the same dates instead of against streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numeric import total
from tillcast.operators.cleaning import (
    LINE_COLUMNS,
    deduplicate_lines,
    revenue,
    sale_lines,
    with_revenue,
)
from tillcast.operators.daily_demand import (
    PRODUCT_DAY,
    repartition_by_product_day,
    daily_totals,
    drop_null_product_or_date,
)
from tillcast.sources import schemas
from tillcast.sources.incremental import DeduplicatedTable, KeyedTable
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import read_stream, read_table
from tillcast.streaming.runner import process_new_input

SALES_SCHEMA = f"{schemas.INVOICE_LINES}, revenue double"
DAILY_DEMAND_SCHEMA = "stock_code string, demand_date date, demand bigint, line_count bigint, revenue double"


def _read_sales_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    lines = read_stream(spark, data_dir, "invoice_lines", files_per_batch)
    return sale_lines(lines, read_table(spark, data_dir, "service_codes"))


def stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean incoming invoice lines and append deduplicated sales, with revenue, to ``streamed_sales``."""
    outputs = OutputFolder.at(spark, output_dir)
    sales_table = DeduplicatedTable(
        outputs, "streamed_sales", SALES_SCHEMA, "invoice_date", LINE_COLUMNS
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_table.append(
            batch_id, with_revenue(deduplicate_lines(batch_df, batch_df.count()))
        )

    process_new_input(
        _read_sales_stream(spark, data_dir, files_per_batch),
        outputs,
        sales_table.name,
        append_batch,
    )
    return sales_table.read()


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update units, line count and revenue per product and day in ``streamed_demand``.

    Late-arriving lines count towards their invoice date regardless of delay, and duplicates are ignored.
    """
    outputs = OutputFolder.at(spark, output_dir)
    lines_table = DeduplicatedTable(
        outputs,
        "streamed_demand_lines",
        schemas.INVOICE_LINES,
        "invoice_date",
        LINE_COLUMNS,
    )
    demand_table = KeyedTable(
        outputs, "streamed_demand", DAILY_DEMAND_SCHEMA, "demand_date", PRODUCT_DAY
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = lines_table.append(
            batch_id,
            deduplicate_lines(drop_null_product_or_date(batch_df), batch_df.count()),
        )
        measures = F.count("*").alias("line_count"), total(revenue()).alias("revenue")
        demand_table.add(
            batch_id, daily_totals(repartition_by_product_day(new_lines), *measures)
        )

    process_new_input(
        _read_sales_stream(spark, data_dir, files_per_batch),
        outputs,
        demand_table.name,
        upsert_batch,
    )
    return demand_table.read()
