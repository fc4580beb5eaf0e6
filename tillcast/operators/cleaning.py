"""Cleaning and deduplication of raw invoice lines, with an audit of all removed rows."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName, as_column
from tillcast.functions.numeric import percent, total
from tillcast.functions.text import normalise_code
from tillcast.operators.grouping import gather
from tillcast.operators.joins import salted_lookup_join
from tillcast.settings import UNKNOWN_PRODUCT

LINE_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)
CANCELLATION_PREFIX = "C"
SERVICE_CODE_RULE = "service_codes"

# Spark stores a row's strings after its fixed-width fields. This order makes the invoice-level fields (customer,
# time, number, country) adjacent, and likewise the product code and name, so each repeated run compresses as a unit.
SHUFFLE_ORDER = (
    "invoice",
    "country",
    "stock_code",
    "description",
    "price",
    "quantity",
    "customer_id",
    "invoice_date",
)

# Per-line cleaning results that the audit needs.
OUTCOME_COLUMNS = ("removed_by", "is_undescribed", "is_guest", "lacks_id")

# Partition keys of the deduplicated lines.
COLOCATION_KEYS = ("party", "period")


def revenue() -> Column:
    return F.col("quantity") * F.col("price")


def with_revenue(sales: DataFrame) -> DataFrame:
    return sales.withColumn("revenue", revenue())


def normalise_ids(lines: DataFrame) -> DataFrame:
    """Trim and upper-case invoice numbers and stock codes. Null IDs stay null."""
    return lines.withColumns(
        {name: normalise_code(name) for name in ("invoice", "stock_code")}
    )


def _line_rules() -> dict[str, Column]:
    """Return the row-level validation predicates by rule name, in audit order. Null values pass."""
    return {
        "cancellations": ~F.coalesce(
            F.col("invoice").startswith(CANCELLATION_PREFIX), F.lit(False)
        ),
        "quantity": F.col("quantity").isNull() | (F.col("quantity") > 0),
        "price": F.col("price").isNull() | (F.col("price") > 0),
    }


def sale_lines(lines: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Filter out cancellations, non-positive quantities or prices, and service fees. Duplicates are retained."""
    valid_df = normalise_ids(lines).filter(reduce(and_, _line_rules().values()))
    return valid_df.join(service_codes, "stock_code", "left_anti").select(
        *lines.columns
    )


def reorder_for_shuffle(lines: DataFrame) -> DataFrame:
    """Reorder the columns to :data:`SHUFFLE_ORDER`, placing any extra columns first."""
    return lines.select(*lines.drop(*SHUFFLE_ORDER).columns, *SHUFFLE_ORDER)


def deduplicate_lines(
    lines: DataFrame,
    rows: int,
    *measures: Column,
    owner: str = "invoice",
    period: ColumnOrName = "invoice_date",
    keep_keys: bool = False,
) -> DataFrame:
    """Deduplicate approximately ``rows`` lines, aggregating any ``measures`` over each set of duplicates.

    Lines are co-located by ``owner`` and ``period``, so they compress well and later aggregations on these keys
    benefit from map-side combining. Lines with a null owner are hashed across all tasks. With ``keep_keys`` the
    output includes the :data:`COLOCATION_KEYS`; aggregations that group by them need no shuffle.
    """
    owner_key = F.coalesce(F.col(owner), F.xxhash64(*LINE_COLUMNS).cast("string"))
    partition_keys = dict(zip(COLOCATION_KEYS, (owner_key, as_column(period))))
    # Including the partition keys in the grouping columns avoids a second shuffle.
    partitioned_df = gather(lines, rows, *partition_keys.values()).withColumns(
        partition_keys
    )
    columns = [*partition_keys, *LINE_COLUMNS]
    deduped_df = (
        partitioned_df.groupBy(columns).agg(*measures)
        if measures
        else partitioned_df.select(columns).distinct()
    )
    return deduped_df if keep_keys else deduped_df.drop(*partition_keys)


def clean_lines(lines: DataFrame, service_codes: DataFrame) -> DataFrame:
    """Return deduplicated valid sales, including guest sales. Triggers a raw row count, which reads no columns."""
    return deduplicate_lines(sale_lines(lines, service_codes), lines.count())


def apply_cleaning_rules(
    lines: DataFrame,
    rows: int,
    service_codes: DataFrame,
    **dedup_options: ColumnOrName | bool,
) -> DataFrame:
    """Deduplicate approximately ``rows`` lines and set ``removed_by`` to the first rule each one fails, if any.

    Both the clean lines and the audit derive from this result, so a job that needs both shuffles once.
    ``dedup_options`` forwards ``owner``, ``period`` and ``keep_keys`` to :func:`deduplicate_lines`.
    """
    is_service = F.col("stock_code").isin(service_codes.select("stock_code"))
    violations = [F.when(~predicate, name) for name, predicate in _line_rules().items()]
    removed_by = F.coalesce(*violations, F.when(is_service, SERVICE_CODE_RULE))
    return deduplicate_lines(normalise_ids(lines), rows, **dedup_options).withColumn(
        "removed_by", removed_by
    )


def passes_cleaning_rules() -> Column:
    return F.col("removed_by").isNull()


def has_description() -> Column:
    return F.col("description").isNotNull()


def with_outcomes(flagged_df: DataFrame) -> DataFrame:
    """Add the remaining :data:`OUTCOME_COLUMNS`."""
    return flagged_df.withColumns(
        {
            "is_undescribed": ~has_description(),
            "is_guest": F.col("customer_id").isNull(),
            "lacks_id": F.col("invoice").isNull() | F.col("stock_code").isNull(),
        }
    )


def count_outcomes(flagged_df: DataFrame) -> DataFrame:
    return (
        with_outcomes(flagged_df)
        .groupBy(*OUTCOME_COLUMNS)
        .agg(F.count("*").alias("lines"))
    )


def build_cleaning_audit(raw_row_count: int, outcome_counts: DataFrame) -> DataFrame:
    """Build a single-row audit that counts every raw line as a duplicate, removed by a rule, or retained.

    ``outcome_counts`` holds the line counts after deduplication; ``raw_row_count`` is the total before it.
    """

    def count_lines(condition: Column) -> Column:
        return total(F.when(condition, F.col("lines")))

    counts = outcome_counts.agg(
        total("lines").alias("distinct_rows"),
        *(
            count_lines(F.col("removed_by") == rule).alias(f"{rule}_removed")
            for rule in [*_line_rules(), SERVICE_CODE_RULE]
        ),
        count_lines(passes_cleaning_rules()).alias("final_rows"),
        count_lines(passes_cleaning_rules() & F.col("is_undescribed")).alias(
            "descriptions_filled"
        ),
        count_lines(passes_cleaning_rules() & F.col("is_guest")).alias("guest_rows"),
        count_lines(passes_cleaning_rules() & F.col("lacks_id")).alias("null_id_rows"),
    )
    return counts.withColumn(
        "initial_rows", F.lit(raw_row_count).cast("bigint")
    ).select(
        "initial_rows",
        (F.col("initial_rows") - F.col("distinct_rows")).alias("duplicates_removed"),
        *counts.drop("distinct_rows").columns,
        percent("final_rows", "initial_rows").alias("retention_pct"),
    )


def most_frequent_descriptions(description_counts: DataFrame) -> DataFrame:
    """Return each stock code's most frequent description as ``usual_description``, breaking ties lexicographically."""
    sort_key = F.when(has_description(), F.struct(-F.col("lines"), "description"))
    most_frequent = F.coalesce(F.min(sort_key)["description"], F.lit(UNKNOWN_PRODUCT))
    return description_counts.groupBy("stock_code").agg(
        most_frequent.alias("usual_description")
    )


def count_descriptions(sales: DataFrame) -> DataFrame:
    return sales.groupBy("stock_code", "description").agg(F.count("*").alias("lines"))


def fill_descriptions(sales: DataFrame, description_counts: DataFrame) -> DataFrame:
    """Fill null descriptions with the product's most frequent one, using the output of :func:`count_descriptions`.

    Only lines with a null description are shuffled.
    """
    null_counts = description_counts.filter(~has_description()).withColumnRenamed(
        "lines", "count"
    )
    lookup_df = most_frequent_descriptions(description_counts)
    joined_df = salted_lookup_join(
        sales.filter(~has_description()),
        lookup_df,
        "stock_code",
        LINE_COLUMNS,
        counts=null_counts,
    )
    filled_df = joined_df.withColumn(
        "description", F.coalesce("usual_description", F.lit(UNKNOWN_PRODUCT))
    )
    return (
        sales.filter(has_description())
        .select(*LINE_COLUMNS)
        .union(filled_df.select(*LINE_COLUMNS))
    )
