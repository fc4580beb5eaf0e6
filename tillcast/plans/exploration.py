"""Exploratory analysis of the raw ledger: data quality, order sizes, sales over time and products."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import profiling
from tillcast.plans.inputs import read_valid_lines
from tillcast.session import checkpoint, run_concurrently
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import read_table


def _read_quantity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.quantity_counts(read_valid_lines(spark, data_dir))


def _read_line_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.line_volume(read_valid_lines(spark, data_dir))


def _read_active_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.active_day_counts(read_valid_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ledger column: missing and distinct counts, most frequent string value, and numeric range."""
    return profiling.column_profile(
        read_table(spark, data_dir, "invoice_lines"), measures=["quantity", "price"]
    )


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines that are duplicates, are cancellations, or have an implausible quantity or price."""
    return profiling.quality_flags(read_table(spark, data_dir, "invoice_lines"))


def quantity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order-line quantities with exact percentiles, spread and box-plot outliers."""
    return profiling.quantity_distribution(
        checkpoint(_read_quantity_counts(spark, data_dir))
    )


def quantity_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    max_quantity: int = profiling.ORDINARY_QUANTITY,
    bins: int = profiling.BINS,
) -> DataFrame:
    """Build an equal-width histogram of order-line quantities up to ``max_quantity``."""
    return profiling.quantity_histogram(
        _read_quantity_counts(spark, data_dir), max_quantity, bins
    )


def approx_quantity_percentiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = profiling.QUANTITY_PERCENTS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate order-size percentiles per month and overall, each within ``rank_error`` of its true rank."""
    return profiling.estimated_quantity_percentiles(
        read_valid_lines(spark, data_dir), percents, rank_error
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total units for every calendar day, including days without sales, with a seven-day moving average."""
    return profiling.daily_volume(_read_line_volume(spark, data_dir))


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and line counts by day of the week."""
    return profiling.weekday_volume(_read_line_volume(spark, data_dir))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and line counts by calendar month to show seasonality."""
    return profiling.monthly_volume(_read_line_volume(spark, data_dir))


def product_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise active days per product, showing how much of the catalogue is too sparse to forecast."""
    return profiling.product_activity(_read_active_day_counts(spark, data_dir))


def best_selling_products(
    spark: SparkSession, data_dir: str, *, count: int = profiling.BEST_SELLERS
) -> DataFrame:
    """Rank the best sellers by units, and by the number of invoices they appear on."""
    return profiling.best_sellers(read_valid_lines(spark, data_dir), count)


def sales_exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every profile of the raw ledger as a table named after its job, and return the summary metrics.

    Three scans run concurrently: one for full rows, one for each column's values, and a column-pruned one for
    dates, products and quantities. This is cheaper than caching the ledger.
    """
    outputs = OutputFolder.at(spark, output_dir)

    def write_profiles(
        counts: DataFrame, **profile_builders: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        checkpointed_counts = checkpoint(counts)
        run_concurrently(
            spark,
            *(
                partial(outputs.write_table, name, build(checkpointed_counts))
                for name, build in profile_builders.items()
            ),
        )
        return checkpointed_counts

    def write_line_profiles() -> DataFrame:
        flags, best_sellers = profiling.flags_and_best_sellers(
            read_table(spark, data_dir, "invoice_lines")
        )
        outputs.write_table("best_selling_products", best_sellers)
        return outputs.write_table("quality_flag_counts", flags)

    def write_sales_profiles() -> list[DataFrame]:
        daily_counts, active_day_counts, quantity_counts = profiling.counts_in_one_pass(
            read_valid_lines(spark, data_dir)
        )
        return run_concurrently(
            spark,
            lambda: write_profiles(
                daily_counts,
                daily_sales_trend=profiling.daily_volume,
                weekday_demand=profiling.weekday_volume,
                monthly_demand=profiling.monthly_volume,
            ),
            lambda: write_profiles(
                active_day_counts, product_activity_profile=profiling.product_activity
            ),
            lambda: write_profiles(
                quantity_counts,
                quantity_distribution=profiling.quantity_distribution,
                quantity_histogram=profiling.quantity_histogram,
            ),
        )

    flags, (volume, products, _), _ = run_concurrently(
        spark,
        write_line_profiles,
        write_sales_profiles,
        lambda: outputs.write_table("column_profile", column_profile(spark, data_dir)),
    )
    return outputs.write_table("headline", profiling.headline(flags, volume, products))
