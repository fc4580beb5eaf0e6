"""Build, validate, split and restate the daily demand table."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import (
    catalogue,
    daily_demand,
    product_sales,
    splits,
    uploads,
    validation,
)
from tillcast.operators.drift import split_periods
from tillcast.operators.grouping import gather
from tillcast.plans.inputs import (
    has_only_clean_sales,
    read_demand,
    read_ledger,
    read_sales,
)
from tillcast.session import checkpoint, run_concurrently
from tillcast.settings import (
    MIN_ACTIVE_DAYS,
    MONITORING_PERIODS,
    TRAINING_CUTOFF,
    VALIDATION_DAYS,
    MonitoringPeriods,
)
from tillcast.sources import schemas
from tillcast.sources.incremental import (
    AppliedParts,
    BatchedTable,
    KeyedTable,
    content_digest,
    collect_distinct_dates,
    build_date_filter,
)
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import read_as_stored, read_table

RESTATED_DEMAND_SCHEMA = "stock_code string, demand_date date, demand double, upload_id bigint, change_type string"
UPLOADED_ROWS_SCHEMA = (
    f"{schemas.DEMAND_UPLOADS}, copies bigint, faults array<string>, digest string"
)
CATALOGUE_SCHEMA = (
    "stock_code string, description string, first_date date, last_date date, active_days bigint, "
    "total_demand bigint, transaction_count bigint, eligible boolean"
)

# Stock codes on the planner's watch list, as entered (not normalised).
WATCHED_CODES = (" 0000417a ", "no-such-code")

# Stock codes shown alongside the best sellers in the planner's product picker, if they exist.
PINNED_CODES = ("0000417A", "417A", "NO-SUCH-CODE")
PICKER_SIZE = 50


def prepare_daily_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    min_active_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Build the zero-filled daily demand of every product from the raw ledger.

    Writes ``daily_demand``, range-partitioned by product so that lookups can skip files, along with
    ``product_eligibility`` and ``cleaning_audit``. Nothing is written if validation fails, and a rerun
    overwrites all three. ``first_day`` and ``last_day`` default to the date range of the sales.
    """
    outputs = OutputFolder.at(spark, output_dir)
    products, audit = product_sales.clean_and_aggregate(*read_ledger(spark, data_dir))
    eligibility = product_sales.compute_eligibility(products, min_active_days)
    sorted_eligibility = eligibility.orderBy(
        F.desc("eligible"), F.desc("total_demand"), "stock_code"
    )
    with ExitStack() as cleanup_stack:
        demand = product_sales.build_dense_demand(
            products, first_day, last_day, keep=cleanup_stack
        )
        validation.require_sound_demand(demand)
        stored_demand, *_ = run_concurrently(
            spark,
            lambda: outputs.write_table("daily_demand", demand),
            lambda: outputs.write_csv("product_eligibility", sorted_eligibility),
            lambda: outputs.write_json("cleaning_audit", audit),
        )
    return stored_demand


def product_eligibility(
    spark: SparkSession, data_dir: str, *, min_active_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Summarise each product's sales and flag those that sold on enough days to be forecast."""
    return product_sales.compute_eligibility(
        product_sales.aggregate_product_sales(read_sales(spark, data_dir)),
        min_active_days,
    )


def top_eligible_products(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 50,
    min_active_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """List the forecastable products with the highest demand, for a planner to pick from."""
    return catalogue.top_eligible(
        read_table(spark, data_dir, "demand_history"), count, min_active_days
    )


def read_catalogue(spark: SparkSession, output_dir: str) -> DataFrame:
    """The ``product_eligibility`` that :func:`prepare_daily_demand` stored; no rows if there is none."""
    return OutputFolder(spark, output_dir).read_csv(
        "product_eligibility", CATALOGUE_SCHEMA
    )


def look_up_products(
    spark: SparkSession,
    output_dir: str,
    stock_codes: Sequence[str] = (),
    top_products: int = 0,
) -> DataFrame:
    """Return daily demand and catalogue data for exact ``stock_codes`` and the ``top_products`` eligible best sellers.

    Only the outputs of :func:`prepare_daily_demand` are read. An unknown code or a missing table yields no rows.
    """
    products = read_catalogue(spark, output_dir).drop("transaction_count")
    best_sellers = (
        products.filter("eligible")
        .orderBy(F.desc("total_demand"), "stock_code")
        .limit(top_products)
    )
    is_requested = F.col("stock_code").isin(
        [*stock_codes, *(row.stock_code for row in best_sellers.collect())]
    )
    stored_demand = OutputFolder(spark, output_dir).read_table(
        "daily_demand", schemas.DEMAND_HISTORY
    )
    return (
        stored_demand.filter(is_requested)
        .drop("description")
        .join(products.filter(is_requested), "stock_code")
    )


def stored_product_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily demand and the catalogue, then query them for the products in the planner's picker.

    :func:`look_up_products` can serve further lookups from the same folder without reading the ledger.
    """
    outputs = OutputFolder.at(spark, output_dir)
    prepare_daily_demand(spark, data_dir, outputs.path)
    return look_up_products(spark, outputs.path, PINNED_CODES, PICKER_SIZE)


def product_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`product_series` for the planner's watch list."""
    return product_series(spark, data_dir, stock_codes=WATCHED_CODES)


def product_series(
    spark: SparkSession,
    data_dir: str,
    *,
    stock_codes: Sequence[str] = (),
    trend_days: int = 14,
) -> DataFrame:
    """Return the zero-filled daily demand of the requested products, with a trailing mean.

    Codes are trimmed and matched case-insensitively. A code with no sales gets a series of zeros.
    """
    sales = read_sales(spark, data_dir, copies_matter=False)
    series = product_sales.build_demand_for_products(
        sales, stock_codes, has_copies=not has_only_clean_sales(spark, data_dir)
    )
    trend = daily_demand.trailing_mean(
        "demand", trend_days, ["stock_code"], "demand_date"
    )
    return series.withColumn(f"trailing_mean_{trend_days}", trend)


def demand_input_check(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    min_active_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Validate the demand table before training: size, date range, gaps, and row counts on each side of the cutoff.

    Fails if the table or a column is missing, or if any demand is null or infinite. Gaps are only reported.
    """
    return validation.check_training_input(
        read_demand(spark, data_dir), cutoff, min_active_days
    )


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    validation_rows: int = VALIDATION_DAYS,
) -> DataFrame:
    """Assign every product-day to the training, validation or holdout split, in chronological order."""
    return splits.assert_split_order(
        splits.assign_splits(read_demand(spark, data_dir), cutoff, validation_rows)
    )


def demand_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validation errors in each upload of restated demand and flag the uploads that pass."""
    return validation.count_demand_faults(
        read_table(spark, data_dir, "demand_uploads"), by=["upload_id"]
    )


def _compute_input_digests(history: DataFrame, demand_uploads: DataFrame) -> DataFrame:
    """Compute a content digest for each upload and each date in the history."""
    daily_digests = history.groupBy("demand_date").agg(content_digest(history))
    digests = (
        demand_uploads.groupBy("upload_id")
        .agg(content_digest(demand_uploads))
        .unionByName(daily_digests, allowMissingColumns=True)
    )
    return digests.withColumn("part", F.to_json(F.struct("upload_id", "demand_date")))


def demand_upload_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid uploads into a stored copy of the demand table; the latest upload takes precedence.

    Each run processes the uploads and history dates that are new or have changed since ``applied_uploads``
    recorded them, and rewrites only the affected product-days of ``restated_demand``. An upload with any validation
    error is written to ``rejected_uploads`` in full, and any changes from its earlier versions are reverted.
    """
    outputs = OutputFolder.at(spark, output_dir)
    applied = AppliedParts.at(outputs, "applied_uploads")
    target = KeyedTable(
        outputs,
        "restated_demand",
        RESTATED_DEMAND_SCHEMA,
        "demand_date",
        daily_demand.PRODUCT_DAY,
    )
    accepted = BatchedTable(
        outputs, "accepted_uploads", UPLOADED_ROWS_SCHEMA, "demand_date"
    )
    rejected = BatchedTable(outputs, "rejected_uploads", UPLOADED_ROWS_SCHEMA, None)
    history = read_demand(spark, data_dir)
    demand_uploads = read_table(spark, data_dir, "demand_uploads")

    def process_batch(batch_no: int, pending: DataFrame) -> None:
        pending_rows = demand_uploads.join(pending, "upload_id", "left_semi")
        validation_results = validation.count_demand_faults(
            pending_rows, by=["upload_id"]
        ).join(pending.drop("demand_date"), "upload_id")
        validated_rows = checkpoint(
            uploads.with_validation_results(pending_rows, validation_results, "digest")
        )
        accepted_rows, _ = run_concurrently(
            spark,
            lambda: accepted.write(batch_no, validated_rows.filter("passed")),
            lambda: rejected.write(batch_no, validated_rows.filter(~F.col("passed"))),
        )

        superseded_parts = checkpoint(applied.read().join(pending, "part", "left_semi"))
        changed_history_dates = collect_distinct_dates(
            pending.filter(F.col("upload_id").isNull()), "demand_date"
        )
        changes = [
            accepted_rows,
            history.filter(build_date_filter(changed_history_dates, "demand_date")),
        ]
        if not superseded_parts.isEmpty():
            changes += [
                target.read(batch_no, changed_history_dates),
                accepted.read(batch_no).join(superseded_parts, "digest", "left_semi"),
            ]
        keys = reduce(DataFrame.union, (df.select(*target.keys) for df in changes))
        affected_keys = checkpoint(gather(keys, keys.count(), *target.keys).distinct())

        affected_dates = collect_distinct_dates(affected_keys, "demand_date")
        current_digests = (
            applied.read()
            .join(pending, "part", "left_anti")
            .select("digest")
            .union(pending.select("digest"))
        )
        current_uploads = accepted.read(batch_no + 1, affected_dates).join(
            current_digests, "digest", "left_semi"
        )
        target.write(
            batch_no,
            uploads.upsert_uploads(
                history.filter(build_date_filter(affected_dates, "demand_date")),
                current_uploads,
                affected_keys,
            ),
        )
        applied.write(batch_no, pending)

    pending = applied.pending(_compute_input_digests(history, demand_uploads))
    if not pending.isEmpty():
        process_batch(applied.next_batch(), pending)
    return target.read(applied.next_batch()).filter(F.col("change_type").isNotNull())


def schema_quality_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: MonitoringPeriods = MONITORING_PERIODS,
    max_null_share: float = 0.0,
) -> DataFrame:
    """Audit recent demand, uploads and deliveries against their reference data for schema drift and nulls."""
    history, demand_uploads, ledger, deliveries = (
        read_as_stored(spark, data_dir, name)
        for name in (
            "demand_history",
            "demand_uploads",
            "invoice_lines",
            "invoice_deliveries",
        )
    )
    audit_pairs = {
        "history": split_periods(history, periods),
        "uploads": (history, demand_uploads),
        "deliveries": (ledger, deliveries),
    }

    def run_audit(name: str) -> DataFrame:
        result = validation.audit_against_reference(
            *audit_pairs[name], max_null_share=max_null_share
        )
        return result.select(F.lit(name).alias("audit_name"), "*")

    return reduce(DataFrame.unionByName, map(run_audit, audit_pairs))
