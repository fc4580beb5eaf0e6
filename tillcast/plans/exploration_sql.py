"""DuckDB reference queries for :mod:`tillcast.plans.exploration`."""

from tillcast.plans.inputs_sql import trim_whitespace

_CANCELLED = f"coalesce({trim_whitespace('invoice')} LIKE 'C%', false)"

VALID_LINES = f"""
    valid AS (
        SELECT * REPLACE ({trim_whitespace("invoice")} AS invoice, {trim_whitespace("stock_code")} AS stock_code),
               invoice_date::DATE AS sale_date
        FROM invoice_lines WHERE quantity > 0 AND price > 0 AND NOT {_CANCELLED})"""

_VOLUME = "coalesce(sum(quantity), 0)::BIGINT AS units, count(quantity) AS line_count"


def _column_profile_sql(column: str) -> str:
    text_expr = (
        column
        if column in ("invoice", "stock_code", "description", "country")
        else "NULL::VARCHAR"
    )
    numeric_expr = (
        f"{column}::DOUBLE" if column in ("quantity", "price") else "NULL::DOUBLE"
    )
    top_value_sql = f"""
        (SELECT {text_expr} AS text, count(*) AS n FROM invoice_lines GROUP BY ALL) WHERE text IS NOT NULL AND n > 0
        ORDER BY n DESC, text LIMIT 1"""
    return f"""
        SELECT '{column}' AS column_name, count(*) - count({column}) AS missing_count,
               100 * missing_count / nullif(count(*), 0) AS missing_pct, count(DISTINCT {column}) AS distinct_values,
               (SELECT text FROM {top_value_sql}) AS top_value, (SELECT n FROM {top_value_sql}) AS top_count,
               avg({numeric_expr}) AS mean_value, stddev_samp({numeric_expr}) AS std_value,
               min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value
        FROM invoice_lines"""


def _percentiles_sql(column: str, *percentiles: int) -> str:
    return ", ".join(
        f"quantile_cont({column}::DOUBLE, {pct / 100}) AS p{pct}" for pct in percentiles
    )


COLUMN_PROFILE = " UNION ALL ".join(
    map(
        _column_profile_sql,
        "invoice stock_code description quantity invoice_date price customer_id country".split(),
    )
)

QUALITY_FLAG_COUNTS = f"""
    SELECT count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS duplicate_rows,
           count(*) FILTER ({_CANCELLED}) AS cancellation_rows,
           count(*) FILTER (quantity < 0) AS negative_quantity_rows,
           count(*) FILTER (quantity < 0 AND NOT {_CANCELLED}) AS negative_without_cancellation,
           count(*) FILTER (price = 0) AS zero_price_rows, count(*) FILTER (price < 0) AS negative_price_rows
    FROM invoice_lines"""

QUANTITY_DISTRIBUTION = f"""
    WITH {VALID_LINES},
    summary AS (
        SELECT count(*) AS line_count, avg(quantity) AS mean_quantity, stddev_samp(quantity) AS std_quantity,
               min(quantity) AS min_quantity, max(quantity) AS max_quantity,
               {_percentiles_sql("quantity", 25, 50, 75, 90, 95, 99)},
               p25 - 1.5 * (p75 - p25) AS lower_fence, p75 + 1.5 * (p75 - p25) AS upper_fence
        FROM valid)
    SELECT *, (SELECT count(*) FROM valid WHERE quantity < lower_fence OR quantity > upper_fence) AS outliers
    FROM summary"""

QUANTITY_HISTOGRAM = f"""
    WITH {VALID_LINES}, kept AS (FROM valid WHERE quantity <= 50),
    bins AS (
        SELECT unnest(range(50))::INT AS bin_no, lo - pad AS lo, hi + pad AS hi
        FROM (SELECT min(quantity) AS lo, max(quantity) AS hi, if(lo = hi, 0.5, 0) AS pad FROM kept)
        WHERE lo IS NOT NULL),
    edges AS (
        SELECT bin_no, lo + bin_no * (hi - lo) * 0.02 AS low, lo + (bin_no + 1) * (hi - lo) * 0.02 AS high FROM bins)
    SELECT bin_no, low::DOUBLE AS bin_start, high::DOUBLE AS bin_end,
           (SELECT count(*) FROM kept WHERE quantity >= low AND (quantity < high OR bin_no = 49)) AS line_count
    FROM edges"""

DAILY_SALES_TREND = f"""
    WITH {VALID_LINES},
    days AS (
        SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM valid)
    SELECT *, line_count > 0 AS is_trading_day, avg(units) OVER (ORDER BY sale_date ROWS 6 PRECEDING) AS trailing_mean_7
    FROM (SELECT sale_date, {_VOLUME} FROM days LEFT JOIN valid USING (sale_date) GROUP BY ALL)"""

WEEKDAY_DEMAND = f"""
    WITH {VALID_LINES},
    week AS (SELECT day::INT AS day_of_week, dayname(DATE '2011-01-03' + day::INT) AS day_name FROM range(7) days(day))
    SELECT day_of_week, day_name, {_VOLUME} FROM week LEFT JOIN valid ON dayname(sale_date) = day_name GROUP BY ALL"""

MONTHLY_DEMAND = f"""
    WITH {VALID_LINES}
    SELECT date_trunc('month', sale_date)::DATE AS month_start, {_VOLUME}
    FROM valid WHERE sale_date IS NOT NULL GROUP BY ALL"""

PRODUCT_ACTIVITY_PROFILE = f"""
    WITH {VALID_LINES},
    activity AS (
        SELECT count(DISTINCT sale_date) AS n FROM valid
        WHERE stock_code IS NOT NULL AND sale_date IS NOT NULL GROUP BY stock_code)
    SELECT count(*) AS products, avg(n) AS mean_days, stddev_samp(n) AS std_days,
           min(n) AS min_days, max(n) AS max_days, {_percentiles_sql("n", 10, 25, 50, 75, 90, 95)},
           count(*) FILTER (n >= 200) AS steady_products, count(*) FILTER (n < 30) AS sparse_products
    FROM activity"""

BEST_SELLING_PRODUCTS = f"""
    WITH {VALID_LINES},
    items AS (
        SELECT stock_code, description, sum(quantity)::BIGINT AS units, count(DISTINCT invoice) AS invoices
        FROM valid WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY ALL)
    SELECT 'units' AS ranking, (row_number() OVER (ORDER BY units DESC, stock_code, description))::INT AS place, *
    FROM items QUALIFY place <= 10
    UNION ALL
    SELECT 'invoices', (row_number() OVER (ORDER BY invoices DESC, stock_code, description))::INT AS place, *
    FROM items QUALIFY place <= 10"""

SALES_EXPLORATION_REPORT = f"""
    WITH {VALID_LINES}
    SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows, count(*) AS valid_rows,
           100 * count(*) / nullif((SELECT count(*) FROM invoice_lines), 0) AS valid_pct,
           coalesce(sum(quantity), 0)::BIGINT AS total_units, count(DISTINCT stock_code) AS products,
           min(sale_date) AS first_date, max(sale_date) AS last_date,
           coalesce(last_date - first_date + 1, 0) AS calendar_days, count(DISTINCT sale_date) AS trading_days,
           calendar_days - trading_days AS closed_days
    FROM valid"""
