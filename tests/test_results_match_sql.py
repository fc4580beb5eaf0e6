"""Compare each job with its reference SQL, where one exists, on typical, edge-case and empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import assert_same_rows, run_duckdb_query
from tillcast.catalog import Job, get_all_jobs
from tillcast.plans import baselines, customers, demand, ledger, revenue


def get_reference_sql(job: Job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
@pytest.mark.parametrize(
    "job", [job for job in get_all_jobs().values() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    actual = job(spark, data_dir)
    expected = run_duckdb_query(data_dir, get_reference_sql(job))

    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def cleaned(spark, awkward, tmp_path_factory) -> str:
    """Return a data directory containing only the clean sales from the edge-case ledger."""
    data_dir = tmp_path_factory.mktemp("cleaned")
    ledger.clean_sales(spark, awkward).write.parquet(f"{data_dir}/clean_sales.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        revenue.business_overview,
        revenue.top_products_by_revenue,
        customers.customer_rfm,
        demand.product_eligibility,
        demand.product_daily_series,
        baselines.invoices_to_leaderboard,
    ],
)
def test_materialized_clean_sales_give_same_results_as_raw_ledger(
    spark, awkward, cleaned, job
):
    assert_same_rows(
        job(spark, cleaned), run_duckdb_query(awkward, get_reference_sql(job))
    )
