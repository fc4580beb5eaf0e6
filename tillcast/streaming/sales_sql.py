"""DuckDB SQL for the expected output of :mod:`tillcast.streaming.sales` after all input is processed."""

from tillcast.plans.inputs_sql import SALES

STREAM_CLEAN_SALES = f"WITH {SALES} SELECT *, quantity * price AS revenue FROM sales"

STREAM_DAILY_DEMAND = f"""
    WITH {SALES}
    SELECT stock_code, invoice_date::DATE AS demand_date, coalesce(sum(quantity), 0)::BIGINT AS demand,
           count(*) AS line_count, coalesce(sum(quantity * price), 0) AS revenue
    FROM sales WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL"""
