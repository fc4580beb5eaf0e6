"""DuckDB SQL for the results of :mod:`tillcast.plans.revenue`."""

from tillcast.plans.inputs_sql import SALES, MOST_FREQUENT_DESCRIPTIONS

_REVENUE = "coalesce(sum(quantity * price), 0)"
_FIGURES = f"""
    {_REVENUE} AS revenue, count(DISTINCT invoice) AS orders, count(DISTINCT customer_id) AS customers,
    coalesce({_REVENUE} / nullif(count(DISTINCT invoice), 0), 0) AS avg_order_value"""

BUSINESS_OVERVIEW = f"""
    WITH {SALES}
    SELECT count(*) AS line_count, {_FIGURES},
           min(invoice_date)::DATE AS first_date, max(invoice_date)::DATE AS last_date
    FROM sales WHERE invoice_date IS NOT NULL"""

_MONTHS = f"""
    WITH {SALES}
    SELECT date_trunc('month', invoice_date)::DATE AS month_start, count(*) AS line_count, {_FIGURES} FROM sales"""

MONTHLY_REVENUE = f"{_MONTHS} WHERE invoice_date IS NOT NULL GROUP BY month_start"

FILTERED_MONTHLY_REVENUE = f"""
    {_MONTHS}
    WHERE country IN ('Brévane', 'Corvessa', 'Dunhollow') AND invoice_date::DATE BETWEEN '2010-03-15' AND '2011-09-14'
    GROUP BY month_start"""

TOP_COUNTRIES_BY_REVENUE = f"""
    WITH {SALES}
    SELECT (row_number() OVER (ORDER BY round({_REVENUE}, 2) DESC, country))::INT AS place,
           country, {_REVENUE} AS revenue
    FROM sales WHERE invoice_date IS NOT NULL AND country IS NOT NULL GROUP BY country QUALIFY place <= 10"""

TOP_PRODUCTS_BY_REVENUE = f"""
    WITH {SALES}, {MOST_FREQUENT_DESCRIPTIONS},
    filled AS (
        SELECT * REPLACE (coalesce(description, usual_description, 'UNKNOWN PRODUCT') AS description)
        FROM sales LEFT JOIN usual USING (stock_code) WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL)
    SELECT (row_number() OVER (ORDER BY round({_REVENUE}, 2) DESC, stock_code, description))::INT AS place,
           stock_code, description, stock_code || ' \N{EM DASH} ' || left(description, 30) AS product_label,
           {_REVENUE} AS revenue, coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT invoice) AS orders
    FROM filled GROUP BY stock_code, description QUALIFY place <= 10"""

COUNTRY_MONTH_KPIS = f"""
    WITH {SALES},
    located AS (
        SELECT *, strftime(invoice_date, '%Y-%m') AS month FROM sales
        WHERE invoice_date IS NOT NULL AND country IS NOT NULL)
    SELECT 'country_month' AS grain, country, month AS sale_month, {_FIGURES} FROM located GROUP BY country, month
    UNION ALL SELECT 'country', country, 'ALL', {_FIGURES} FROM located GROUP BY country
    UNION ALL SELECT 'month', 'ALL', month, {_FIGURES} FROM located GROUP BY month
    UNION ALL SELECT 'total', 'ALL', 'ALL', {_FIGURES} FROM located HAVING count(*) > 0"""
