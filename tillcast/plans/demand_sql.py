"""DuckDB SQL for the results of :mod:`tillcast.plans.demand`."""

from tillcast.plans.inputs_sql import (
    CUTOFF,
    DENSE_DEMAND,
    HISTORY,
    SALES,
    MOST_FREQUENT_DESCRIPTIONS,
)

PREPARE_DAILY_DEMAND = f"""
    WITH {SALES}, {MOST_FREQUENT_DESCRIPTIONS}, {DENSE_DEMAND}
    SELECT demand_date, stock_code, coalesce(usual_description, 'UNKNOWN PRODUCT') AS description, demand
    FROM dense LEFT JOIN usual USING (stock_code)"""

PRODUCT_ELIGIBILITY = f"""
    WITH {SALES}, {MOST_FREQUENT_DESCRIPTIONS}
    SELECT stock_code, coalesce(usual_description, 'UNKNOWN PRODUCT') AS description,
           min(invoice_date)::DATE AS first_date, max(invoice_date)::DATE AS last_date,
           count(DISTINCT invoice_date::DATE) AS active_days, coalesce(sum(quantity), 0)::BIGINT AS total_demand,
           count(quantity) AS transaction_count, active_days >= 150 AS eligible
    FROM sales LEFT JOIN usual USING (stock_code)
    WHERE stock_code IS NOT NULL GROUP BY stock_code, usual_description"""

STORED_PRODUCT_LOOKUP = f"""
    WITH catalogue AS ({PRODUCT_ELIGIBILITY}),
    picker AS (SELECT stock_code FROM catalogue WHERE eligible ORDER BY total_demand DESC, stock_code LIMIT 50)
    SELECT stock_code, demand_date, demand, catalogue.description, first_date, last_date, active_days, total_demand,
           eligible
    FROM ({PREPARE_DAILY_DEMAND}) JOIN catalogue USING (stock_code)
    WHERE stock_code IN ('0000417A', '417A', 'NO-SUCH-CODE') OR stock_code IN (FROM picker)"""

TOP_ELIGIBLE_PRODUCTS = """
    SELECT (row_number() OVER (ORDER BY sum(demand) DESC, stock_code))::INT AS place, stock_code,
           left(arg_max(description, demand_date), 30) AS short_description,
           count(*) FILTER (demand > 0) AS active_days, sum(demand)::BIGINT AS total_demand
    FROM demand_history GROUP BY stock_code HAVING active_days >= 150 QUALIFY place <= 50"""

PRODUCT_DAILY_SERIES = f"""
    WITH {SALES}, {MOST_FREQUENT_DESCRIPTIONS},
    days AS (
        SELECT unnest(generate_series(min(invoice_date)::DATE, max(invoice_date)::DATE, INTERVAL 1 DAY))::DATE
               AS demand_date
        FROM sales),
    daily AS (SELECT stock_code, invoice_date::DATE AS demand_date, sum(quantity) AS units FROM sales GROUP BY ALL)
    SELECT stock_code, demand_date, coalesce(usual_description, 'UNKNOWN PRODUCT') AS description,
           coalesce(units, 0)::BIGINT AS demand,
           avg(coalesce(units, 0)) OVER (PARTITION BY stock_code ORDER BY demand_date ROWS 13 PRECEDING)
               AS trailing_mean_14
    FROM (SELECT unnest(['0000417A', 'NO-SUCH-CODE']) AS stock_code, demand_date FROM days)
    LEFT JOIN daily USING (stock_code, demand_date) LEFT JOIN usual USING (stock_code)"""

DEMAND_INPUT_CHECK = f"""
    WITH gaps AS (
        SELECT *, demand_date - lag(demand_date) OVER (PARTITION BY stock_code ORDER BY demand_date) - 1 AS gap,
               count(*) FILTER (demand > 0) OVER (PARTITION BY stock_code) AS active_days
        FROM demand_history)
    SELECT count(*) AS total_rows, count(DISTINCT stock_code) AS products,
           count(DISTINCT stock_code) FILTER (active_days >= 150) AS eligible_products,
           min(demand_date) AS first_date, max(demand_date) AS last_date,
           count(*) FILTER (demand_date <= {CUTOFF}) AS train_rows,
           count(*) FILTER (demand_date > {CUTOFF}) AS holdout_rows,
           coalesce(sum(gap), 0)::BIGINT AS missing_days,
           count(DISTINCT stock_code) FILTER (gap > 0) AS products_with_gaps
    FROM gaps"""

CHRONOLOGICAL_SPLIT = f"""
    WITH {HISTORY}
    SELECT stock_code, demand_date, demand,
           CASE WHEN max(age) OVER (PARTITION BY stock_code) <= 30 THEN 'too_short'
                WHEN age <= 30 THEN 'validation' ELSE 'train' END AS split_name
    FROM history
    UNION ALL
    SELECT stock_code, demand_date, demand, 'holdout' FROM demand_history WHERE demand_date > {CUTOFF}"""

DEMAND_UPLOAD_VALIDATION = """
    SELECT upload_id, count(*) AS total_rows,
           count(*) - count(demand_date) AS null_dates, count(*) - count(stock_code) AS null_products,
           count(*) FILTER (demand IS NULL OR isnan(demand)) AS null_demand,
           count(*) FILTER (isinf(demand)) AS infinite_demand,
           count(*) FILTER (isfinite(demand) AND demand < 0) AS negative_demand,
           count(*) - count(DISTINCT {'day': demand_date, 'code': stock_code}) AS duplicate_keys,
           null_dates + null_products + null_demand + infinite_demand + negative_demand + duplicate_keys = 0 AS passed
    FROM demand_uploads GROUP BY upload_id"""

DEMAND_UPLOAD_MERGE = f"""
    WITH winners AS (
        FROM demand_uploads WHERE upload_id IN (SELECT upload_id FROM ({DEMAND_UPLOAD_VALIDATION}) WHERE passed)
        QUALIFY upload_id = max(upload_id) OVER (PARTITION BY stock_code, demand_date))
    SELECT stock_code, demand_date, coalesce(winners.demand, past.demand) AS demand, upload_id,
           CASE WHEN upload_id IS NULL THEN 'kept' WHEN past.demand IS NULL THEN 'inserted' ELSE 'updated' END
               AS change_type
    FROM demand_history past FULL JOIN winners USING (stock_code, demand_date)"""


def _build_audit_query(
    name: str, reference: str, current: str, shared_columns: str
) -> str:
    """Build a query that compares two datasets' schemas and counts nulls in their shared columns."""
    columns = shared_columns.split()
    null_count_expr = " + ".join(
        f"({column} IS NULL OR (typeof({column}) = 'DOUBLE' AND {column}::VARCHAR LIKE '%nan'))::INT"
        for column in columns
    )
    schema_join = f"""
        (SELECT column_name, column_type AS wanted FROM (DESCRIBE FROM {reference}))
        LEFT JOIN (SELECT column_name, column_type AS found FROM (DESCRIBE FROM {current})) USING (column_name)"""
    column_names_expr = (
        "coalesce(string_agg(column_name, ',' ORDER BY column_name), '')"
    )
    return f"""
        SELECT *, reference_nulls / nullif(reference_rows * {len(columns)}, 0) AS reference_null_share,
               current_nulls / nullif(current_rows * {len(columns)}, 0) AS current_null_share,
               CASE WHEN reference_rows * current_rows = 0 OR missing_columns || mismatched_columns <> '' THEN 'FAIL'
                    WHEN reference_nulls + current_nulls > 0 THEN 'WARNING' ELSE 'PASS' END AS status
        FROM (SELECT '{name}' AS audit_name,
                     (SELECT {column_names_expr} FROM {schema_join} WHERE found IS NULL) AS missing_columns,
                     (SELECT {column_names_expr} FROM {schema_join} WHERE found <> wanted) AS mismatched_columns,
                     (SELECT count(*) FROM {reference}) AS reference_rows,
                     (SELECT count(*) FROM {current}) AS current_rows,
                     (SELECT coalesce(sum({null_count_expr}), 0)::BIGINT FROM {reference}) AS reference_nulls,
                     (SELECT coalesce(sum({null_count_expr}), 0)::BIGINT FROM {current}) AS current_nulls)"""


SCHEMA_QUALITY_AUDIT = " UNION ALL ".join(
    [
        _build_audit_query(
            "history",
            "demand_history WHERE demand_date BETWEEN '2011-01-01' AND '2011-08-11'",
            "demand_history WHERE demand_date BETWEEN '2011-08-12' AND '2011-11-07'",
            "demand_date stock_code description demand",
        ),
        _build_audit_query(
            "uploads",
            "demand_history",
            "demand_uploads",
            "demand_date stock_code demand",
        ),
        _build_audit_query(
            "deliveries",
            "invoice_lines",
            "invoice_deliveries",
            "invoice stock_code description quantity invoice_date price customer_id country",
        ),
    ]
)
