"""Invoice ledger pipelines: CSV ingestion, cleaning, and incremental upserts of late-arriving data."""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import to_date, month_start
from tillcast.functions.numeric import total
from tillcast.operators import cleaning
from tillcast.operators.cleaning import LINE_COLUMNS
from tillcast.operators.daily_demand import (
    PRODUCT_DAY,
    repartition_by_product_day,
    daily_totals,
    drop_null_product_or_date,
)
from tillcast.operators.grouping import aggregate_by_each
from tillcast.plans.inputs import read_ledger
from tillcast.session import cached, run_concurrently
from tillcast.sources import schemas
from tillcast.sources.exports import read_export_files, split_export_lines
from tillcast.sources.incremental import (
    AppliedParts,
    BatchedTable,
    KeyedTable,
    content_digest,
    collect_distinct_dates,
)
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import read_table

INITIAL_DELIVERY_NO = 0
DAILY_TOTALS_SCHEMA = "stock_code string, demand_date date, demand bigint, line_count bigint, late_demand bigint, last_delivery int"


def ingest_invoice_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_files: str | None = None
) -> DataFrame:
    """Parse the branches' CSV exports into one typed sales table and quarantine malformed lines.

    Writes ``export_sales``, and ``export_quarantine`` with the file, line number and text of each
    malformed line; a rerun overwrites both. Returns every non-header line with its status.
    Reads the directory or glob pattern in ``csv_files`` if given, otherwise the ``invoice_exports`` table.
    """
    outputs = OutputFolder.at(spark, output_dir)
    exports = (
        read_export_files(spark, csv_files)
        if csv_files
        else read_table(spark, data_dir, "invoice_exports")
    )
    records, malformed = split_export_lines(exports)
    lineage_columns = ("line_id", "file_name")
    sales, quarantine = run_concurrently(
        spark,
        lambda: outputs.write_table(
            "export_sales", records.select(*lineage_columns, *LINE_COLUMNS)
        ),
        lambda: outputs.write_table("export_quarantine", malformed),
    )
    return sales.select(
        *lineage_columns, F.lit("ok").alias("status"), *LINE_COLUMNS
    ).unionByName(
        quarantine.select(*lineage_columns, F.lit("malformed").alias("status")),
        allowMissingColumns=True,
    )


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw ledger, filter it to valid sales, fill missing descriptions and add revenue.

    Writes ``clean_sales`` and a ``cleaning_audit`` that accounts for every removed line; both share one row count
    and one pass of the cleaning rules. The stored table also includes ``sale_date`` and is partitioned by
    ``sale_month``, so that date-filtered reports can skip unrelated data.
    """
    outputs = OutputFolder.at(spark, output_dir)
    lines, service_codes = read_ledger(spark, data_dir)
    row_count = lines.count()
    grouping_sets = [
        ("removed_by", "stock_code", "description"),
        cleaning.OUTCOME_COLUMNS,
    ]
    date_columns = {
        "sale_date": to_date("invoice_date"),
        "sale_month": month_start("invoice_date"),
    }
    # A columnar cache is smaller than a row-based checkpoint, and DISK_ONLY leaves memory for aggregation and sorting.
    with cached(
        cleaning.apply_cleaning_rules(lines, row_count, service_codes),
        StorageLevel.DISK_ONLY,
    ) as flagged_lines:
        description_counts, outcome_counts = aggregate_by_each(
            cleaning.with_outcomes(flagged_lines),
            grouping_sets,
            F.count("*").alias("lines"),
        )
        valid_sales = cleaning.fill_descriptions(
            flagged_lines.filter(cleaning.passes_cleaning_rules()),
            description_counts.filter(cleaning.passes_cleaning_rules()),
        )
        sorted_sales = (
            cleaning.with_revenue(valid_sales)
            .withColumns(date_columns)
            .sortWithinPartitions("sale_month", "sale_date")
        )
        sales, _ = run_concurrently(
            spark,
            lambda: outputs.write_table(
                "clean_sales", sorted_sales, partition_by=["sale_month"]
            ),
            lambda: outputs.write_json(
                "cleaning_audit",
                cleaning.build_cleaning_audit(row_count, outcome_counts),
            ),
        )
    return sales.drop(*date_columns)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines removed by each cleaning rule, in rule order, and the lines that remain."""
    lines, service_codes = read_ledger(spark, data_dir)
    row_count = lines.count()
    return cleaning.build_cleaning_audit(
        row_count,
        cleaning.count_outcomes(
            cleaning.apply_cleaning_rules(lines, row_count, service_codes)
        ),
    )


def _deduplicate_delivered_lines(
    lines: DataFrame, estimated_row_count: int
) -> DataFrame:
    """Deduplicate invoice lines, keeping the lowest ``delivery_no`` for each."""
    return cleaning.deduplicate_lines(
        lines, estimated_row_count, F.min("delivery_no").alias("delivery_no")
    )


def _aggregate_daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate already deduplicated lines into totals per product and day."""
    return daily_totals(
        lines,
        F.count("*").alias("line_count"),
        total(
            F.when(F.col("delivery_no") > INITIAL_DELIVERY_NO, F.col("quantity"))
        ).alias("late_demand"),
        F.max("delivery_no").alias("last_delivery"),
    )


def _file_modified_millis() -> Column:
    return F.unix_millis("_metadata.file_modification_time")


def _fingerprint_input_parts(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Fingerprint deliveries by content, and ledger files by size and modification time to avoid reading columns."""
    file_fingerprint = F.concat_ws(":", "_metadata.file_size", _file_modified_millis())
    ledger_files = ledger.select(
        "_metadata.file_path", file_fingerprint, _file_modified_millis()
    ).toDF("part", "digest", "written_at")
    delivery_digests = deliveries.groupBy("delivery_no").agg(content_digest(deliveries))
    delivery_parts = delivery_digests.withColumn(
        "part", F.concat(F.lit("delivery "), "delivery_no")
    )
    ledger_parts = ledger_files.distinct().withColumn(
        "delivery_no", F.lit(INITIAL_DELIVERY_NO)
    )
    return delivery_parts.unionByName(ledger_parts, allowMissingColumns=True)


def _select_lines_for_parts(
    parts: DataFrame, ledger: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the invoice lines for ``parts``. Spark prunes ledger files older than the oldest file in ``parts``."""
    ledger_parts = parts.filter(F.col("delivery_no") == INITIAL_DELIVERY_NO)
    recent_lines = ledger.filter(
        _file_modified_millis()
        >= F.lit(ledger_parts.agg(F.min("written_at")).first()[0])
    )
    # Safe to broadcast: at most one row per file, and Spark already holds the table's file listing in memory.
    ledger_lines = recent_lines.withColumn("part", F.col("_metadata.file_path")).join(
        F.broadcast(ledger_parts), "part"
    )
    return deliveries.join(parts, "delivery_no", "left_semi").unionByName(
        ledger_lines.select(*deliveries.columns)
    )


def late_delivery_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    through_delivery: int | None = None
) -> DataFrame:
    """Upsert daily totals from late-arriving deliveries, deduplicating re-sent lines.

    The ledger is delivery 0. Each run ingests the deliveries (up to ``through_delivery`` if given) and ledger
    files that are new or have changed since ``applied_deliveries`` recorded them. It writes their sales partitioned
    by month and recomputes only the affected product-days. Previously ingested lines are never deleted.
    """
    outputs = OutputFolder.at(spark, output_dir)
    applied_parts = AppliedParts.at(outputs, "applied_deliveries")
    sales_table = BatchedTable(
        outputs, "delivered_sales", schemas.INVOICE_DELIVERIES, "invoice_date"
    )
    totals_table = KeyedTable(
        outputs, "daily_totals", DAILY_TOTALS_SCHEMA, "demand_date", PRODUCT_DAY
    )
    ledger, service_codes = read_ledger(spark, data_dir)
    deliveries = read_table(spark, data_dir, "invoice_deliveries")
    if through_delivery is not None:
        deliveries = deliveries.filter(F.col("delivery_no") <= through_delivery)

    pending_parts = applied_parts.pending(_fingerprint_input_parts(ledger, deliveries))
    if not pending_parts.isEmpty():
        batch_no = applied_parts.next_batch()
        lines = _select_lines_for_parts(pending_parts, ledger, deliveries)
        valid_sales = drop_null_product_or_date(
            cleaning.sale_lines(lines, service_codes)
        )
        batch_sales = sales_table.write(
            batch_no, _deduplicate_delivered_lines(valid_sales, lines.count())
        )
        updated_totals = _aggregate_daily_totals(
            repartition_by_product_day(batch_sales)
        )
        if batch_no > 0:
            stored_sales = sales_table.read(
                batch_no + 1, collect_distinct_dates(batch_sales, "invoice_date")
            )
            stored_sales = _deduplicate_delivered_lines(
                stored_sales, stored_sales.count()
            )
            # Spark pushes this semi join below the shuffle when the deliveries are small enough to broadcast.
            updated_totals = _aggregate_daily_totals(stored_sales).join(
                updated_totals, list(PRODUCT_DAY), "left_semi"
            )
        totals_table.write(batch_no, updated_totals)
        applied_parts.write(batch_no, pending_parts)
    return totals_table.read(applied_parts.next_batch())
