"""Input readers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.additive import EFFECTS, AdditiveForecaster
from tillcast.models.hybrid import SETTINGS_SCHEMA
from tillcast.operators import cleaning, kpis, profiling
from tillcast.settings import SalesSelection
from tillcast.sources.outputs import OutputFolder
from tillcast.sources.tables import has_table, read_as_stored, read_table

BEST_PARAMETERS_TABLE = "best_parameters"


def read_ledger(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw invoice lines and the service codes needed to clean them."""
    return read_table(spark, data_dir, "invoice_lines"), read_table(
        spark, data_dir, "service_codes"
    )


def has_only_clean_sales(spark: SparkSession, data_dir: str) -> bool:
    return not has_table(spark, data_dir, "invoice_lines") and has_table(
        spark, data_dir, "clean_sales"
    )


def read_sales(
    spark: SparkSession, data_dir: str, copies_matter: bool = True
) -> DataFrame:
    """Return cleaned, deduplicated sales from ``invoice_lines``, falling back to a stored ``clean_sales`` table.

    For metrics unaffected by duplicates, pass ``copies_matter=False`` to skip deduplication and avoid a shuffle.
    """
    if has_only_clean_sales(spark, data_dir):
        return read_table(spark, data_dir, "clean_sales")
    clean_fn = cleaning.clean_lines if copies_matter else cleaning.sale_lines
    return clean_fn(*read_ledger(spark, data_dir))


def read_selected_sales(
    spark: SparkSession, data_dir: str, selection: SalesSelection
) -> DataFrame:
    """Read sales matching ``selection``, with partition pruning if ``clean_sales`` is partitioned by month."""
    sales = read_sales(spark, data_dir)
    stored = (
        read_as_stored(spark, data_dir, "clean_sales")
        if has_only_clean_sales(spark, data_dir)
        else sales
    )
    if {"sale_month", "sale_date"} <= set(stored.columns):
        if start_date := selection.first_day:
            stored = stored.filter(
                (F.col("sale_month") >= start_date.replace(day=1))
                & (F.col("sale_date") >= start_date)
            )
        if end_date := selection.last_day:
            stored = stored.filter(
                (F.col("sale_month") <= end_date) & (F.col("sale_date") <= end_date)
            )
        sales = stored.select(*sales.columns)
    return kpis.select_sales(sales, selection)


def read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.filter_valid_lines(read_table(spark, data_dir, "invoice_lines"))


def read_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read daily demand without product descriptions."""
    return read_table(spark, data_dir, "demand_history").select(
        "stock_code", "demand_date", "demand"
    )


def read_additive_forecaster(
    spark: SparkSession, data_dir: str, effects: Sequence[str] = EFFECTS
) -> AdditiveForecaster:
    """Create an additive forecaster configured with the shop's holiday calendar."""
    return AdditiveForecaster.with_calendar(
        read_table(spark, data_dir, "shop_holidays"), effects
    )


def read_tuned_settings(spark: SparkSession, tuned_dir: str | None) -> DataFrame | None:
    """Read the tuned per-product settings from ``tuned_dir``, or return None if no directory is given."""
    if tuned_dir is None:
        return None
    folder = OutputFolder(spark, tuned_dir)
    if not folder.is_complete(BEST_PARAMETERS_TABLE):
        raise FileNotFoundError(
            f"No tuned settings in {folder.location(BEST_PARAMETERS_TABLE)}"
        )
    return folder.read_json(BEST_PARAMETERS_TABLE, SETTINGS_SCHEMA)
