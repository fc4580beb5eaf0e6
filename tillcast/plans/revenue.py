"""Business KPIs from cleaned sales: revenue, orders and customers by month, country and product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import kpis
from tillcast.plans.inputs import read_sales, read_selected_sales
from tillcast.session import checkpoint
from tillcast.settings import ALL_SALES, SalesSelection
from tillcast.sources.outputs import OutputFolder

# Country and date range filter for the dashboard's saved monthly view.
DASHBOARD_FILTER = SalesSelection(
    ("Brévane", "Corvessa", "Dunhollow"), date(2010, 3, 15), date(2011, 9, 14)
)

OVERVIEW_TABLE = "business_overview"
OVERVIEW_SCHEMA = (
    "line_count bigint, revenue double, orders bigint, customers bigint, avg_order_value double, "
    "first_date date, last_date date, monthly_revenue array<struct<month_start: date, revenue: double>>"
)


def _has_overview(outputs: OutputFolder) -> bool:
    """Return whether exactly one complete summary record is stored. Only its date fields may be null."""
    if not outputs.is_complete(OVERVIEW_TABLE):
        return False
    records = outputs.read_json(OVERVIEW_TABLE, OVERVIEW_SCHEMA).take(2)
    return len(records) == 1 and all(
        value is not None
        for name, value in records[0].asDict().items()
        if not name.endswith("_date")
    )


def business_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refresh: bool = False,
) -> DataFrame:
    """Return the dashboard's sales overview from the stored JSON summary.

    The summary, which also includes monthly revenue, is recomputed from the sales ledger if it is
    missing or unreadable, or if ``refresh`` is set.
    """
    outputs = OutputFolder.at(spark, output_dir)
    if refresh or not _has_overview(outputs):
        outputs.write_json(
            OVERVIEW_TABLE, kpis.build_kpi_overview(read_sales(spark, data_dir))
        )
    return outputs.read_json(OVERVIEW_TABLE, OVERVIEW_SCHEMA).drop("monthly_revenue")


def filtered_monthly_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return :func:`monthly_revenue` filtered to the dashboard's saved view."""
    return monthly_revenue(spark, data_dir, output_dir, selection=DASHBOARD_FILTER)


def monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    selection: SalesSelection = ALL_SALES,
) -> DataFrame:
    """Compute monthly revenue, orders and customers for all or selected sales, and export them as CSV."""
    monthly_kpis = checkpoint(
        kpis.compute_monthly_kpis(read_selected_sales(spark, data_dir, selection))
    )
    OutputFolder.at(spark, output_dir).write_csv(
        "monthly_revenue", monthly_kpis.orderBy("month_start")
    )
    return monthly_kpis


def top_countries_by_revenue(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    selection: SalesSelection = ALL_SALES,
) -> DataFrame:
    """Rank the countries with the highest revenue."""
    return kpis.top_countries(read_selected_sales(spark, data_dir, selection), count)


def top_products_by_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 10,
    selection: SalesSelection = ALL_SALES,
) -> DataFrame:
    """Rank the products with the highest revenue, with their units and orders, and export them as CSV."""
    products = checkpoint(
        kpis.top_products(read_selected_sales(spark, data_dir, selection), count)
    )
    OutputFolder.at(spark, output_dir).write_csv(
        "top_products", products.orderBy("place")
    )
    return products


def country_month_kpis(
    spark: SparkSession, data_dir: str, *, selection: SalesSelection = ALL_SALES
) -> DataFrame:
    """Return sales KPIs by country and month, with exact subtotals and a grand total."""
    return kpis.country_month_cube(read_selected_sales(spark, data_dir, selection))


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct orders and customers, without shuffling the sales ledger."""
    return kpis.estimate_distinct_counts(
        read_sales(spark, data_dir, copies_matter=False)
    )
