"""Data quality checks for daily demand tables, and audits against a reference dataset."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import DataQualityError
from tillcast.functions.numeric import is_finite, null_to_zero, total
from tillcast.operators.catalogue import active_days
from tillcast.settings import MIN_ACTIVE_DAYS
from tillcast.sources.tables import create_literal_df

FAULTS = (
    "null_dates",
    "null_products",
    "null_demand",
    "infinite_demand",
    "negative_demand",
    "duplicate_keys",
)

# Dates are tracked in a bigint bitmask, one bit per day.
DAYS_PER_MASK = 64


def count_demand_faults(demand: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count violations of each data quality check, overall or per group, and add a ``passed`` flag.

    Duplicate product-days are counted with a bitmask of one bit per day, as the row count minus the
    number of set bits. This reduces a dense table 64-fold before the shuffle.
    """
    units = F.col("demand").cast("double")
    is_missing = units.isNull() | F.isnan(units)
    checks = {
        "null_dates": F.col("demand_date").isNull(),
        "null_products": F.col("stock_code").isNull(),
        "null_demand": is_missing,
        "infinite_demand": ~is_missing & ~is_finite(units),
        "negative_demand": is_finite(units) & (units < 0),
    }
    day_bit = F.expr(
        f"shiftleft(1L, pmod(coalesce(unix_date(demand_date), 0), {DAYS_PER_MASK}))"
    )
    partial_counts = demand.groupBy(
        *by, "stock_code", F.floor(F.unix_date("demand_date") / DAYS_PER_MASK)
    ).agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(check).alias(name) for name, check in checks.items()),
        (F.count("*") - F.bit_count(F.bit_or(day_bit))).alias("duplicate_keys"),
    )
    counts = partial_counts.groupBy(*by).agg(
        *(total(name).alias(name) for name in ("total_rows", *FAULTS))
    )
    return counts.withColumn("passed", reduce(add, map(F.col, FAULTS)) == 0)


def require_sound_demand(demand: DataFrame) -> None:
    """Validate the demand table, raising a ``DataQualityError`` that lists every failed check."""
    counts = count_demand_faults(demand).first()
    if not counts.passed:
        failed_checks = ", ".join(
            f"{name}={counts[name]}" for name in FAULTS if counts[name]
        )
        raise DataQualityError(f"The daily demand table is unsound: {failed_checks}")


def check_training_input(
    demand: DataFrame, cutoff: date, min_active_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Return a single-row summary of a demand table's size, date range and gaps. Raise on null or infinite demand."""
    product_stats = demand.groupBy("stock_code").agg(
        F.count("*").alias("rows"),
        active_days().alias("active_days"),
        F.min("demand_date").alias("first_date"),
        F.max("demand_date").alias("last_date"),
        F.count_if(F.col("demand_date") <= cutoff).alias("train_rows"),
        F.count_if(~is_finite(F.col("demand").cast("double"))).alias("unusable_rows"),
    )
    missing_days = F.datediff("last_date", "first_date") + 1 - F.col("rows")
    summary = product_stats.agg(
        total("rows").alias("total_rows"),
        F.count("stock_code").alias("products"),
        F.count_if(F.col("active_days") >= min_active_days).alias("eligible_products"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        total("train_rows").alias("train_rows"),
        total(F.col("rows") - F.col("train_rows")).alias("holdout_rows"),
        total(missing_days).alias("missing_days"),
        F.count_if(missing_days > 0).alias("products_with_gaps"),
        total("unusable_rows").alias("unusable_rows"),
    )
    summary_row = summary.first()
    if summary_row.unusable_rows:
        raise DataQualityError(
            f"Demand is null or infinite in {summary_row.unusable_rows} rows"
        )
    return create_literal_df(
        demand.sparkSession, [summary_row.asDict()], summary.schema
    ).drop("unusable_rows")


def _count_null_cells(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the null or NaN values across ``columns`` in each row."""
    dtypes = dict(df.dtypes)
    null_flags = [
        (
            F.col(name).isNull() | F.isnan(name)
            if dtypes[name] in ("float", "double")
            else F.col(name).isNull()
        )
        for name in columns
    ]
    return reduce(add, (flag.cast("int") for flag in null_flags), F.lit(0))


def audit_against_reference(
    reference: DataFrame,
    current: DataFrame,
    required: Sequence[str] | None = None,
    max_null_share: float = 0.0,
    mistyped: Sequence[str] = (),
) -> DataFrame:
    """Return a single-row comparison of two datasets on the ``required`` columns (default: all reference columns).

    The status is FAIL if a dataset is empty or a column is missing or has a type mismatch, WARNING if
    either dataset's null rate exceeds ``max_null_share``, and PASS otherwise. ``mistyped`` lists columns
    that had the wrong type before they were cast.
    """
    reference_types = dict(reference.dtypes)
    current_types = dict(current.dtypes)
    required = sorted(reference.columns if required is None else required)
    common_cols = [
        name for name in required if name in reference_types and name in current_types
    ]
    missing_cols = [name for name in required if name not in common_cols]
    mismatched_cols = [
        name
        for name in common_cols
        if name in mistyped or reference_types[name] != current_types[name]
    ]

    datasets = {"reference": reference, "current": current}
    reference_counts, current_counts = (
        df.agg(
            F.count("*").alias(f"{label}_rows"),
            total(_count_null_cells(df, common_cols)).alias(f"{label}_nulls"),
        )
        for label, df in datasets.items()
    )
    counts = reference_counts.unionByName(current_counts, allowMissingColumns=True).agg(
        *(
            F.max(f"{label}_{metric}").alias(f"{label}_{metric}")
            for metric in ("rows", "nulls")
            for label in datasets
        )
    )
    null_shares = {
        label: F.try_divide(f"{label}_nulls", F.col(f"{label}_rows") * len(common_cols))
        for label in datasets
    }
    has_failed = F.lit(bool(missing_cols or mismatched_cols)) | (
        F.least("reference_rows", "current_rows") == 0
    )
    exceeds_null_threshold = (
        null_to_zero(F.greatest(*null_shares.values())) > max_null_share
    )
    return counts.select(
        F.lit(",".join(missing_cols)).alias("missing_columns"),
        F.lit(",".join(mismatched_cols)).alias("mismatched_columns"),
        "*",
        *(share.alias(f"{label}_null_share") for label, share in null_shares.items()),
        F.when(has_failed, "FAIL")
        .when(exceeds_null_threshold, "WARNING")
        .otherwise("PASS")
        .alias("status"),
    )
