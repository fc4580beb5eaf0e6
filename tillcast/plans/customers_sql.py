"""DuckDB SQL for the results of :mod:`tillcast.plans.customers`."""

from tillcast.plans.inputs_sql import SALES

CUSTOMER_RFM = f"""
    WITH {SALES}
    SELECT customer_id,
           (date_diff('microsecond', max(invoice_date), (SELECT max(invoice_date) + INTERVAL 24 HOUR FROM sales))
            // 86400000000)::INT AS recency,
           count(DISTINCT invoice) AS frequency, coalesce(sum(quantity * price), 0) AS monetary,
           coalesce(monetary / nullif(frequency, 0), 0) AS avg_order_value,
           (max(invoice_date) <= (SELECT max(invoice_date) - INTERVAL 90 DAY FROM sales))::INT AS churn
    FROM sales WHERE invoice_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_KPIS = f"""
    SELECT count(*) AS customers, count(*) FILTER (recency > 90) AS churned_customers,
           count(*) FILTER (recency <= 90) AS active_customers, 100 * avg(churn) AS churn_pct,
           avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
    FROM ({CUSTOMER_RFM})"""

CUSTOMER_SEARCH = f"""
    SELECT customer_id, recency, frequency, monetary, churn, count(*) OVER () AS total_matches
    FROM ({CUSTOMER_RFM}) WHERE customer_id::VARCHAR LIKE '%17%' ORDER BY customer_id LIMIT 500"""
