"""DuckDB SQL for the results of :mod:`tillcast.plans.ledger`."""

from tillcast.plans.inputs_sql import (
    IS_SALE,
    NORMALISED,
    SALES,
    MOST_FREQUENT_DESCRIPTIONS,
)

_CSV_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 8) + "$"

INGEST_INVOICE_EXPORTS = rf"""
    WITH split AS (
        SELECT line_id, file_name, regexp_matches(line_text, '{_CSV_RECORD_PATTERN}') AS ok,
               regexp_extract(line_text, '{_CSV_RECORD_PATTERN}', ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h']) AS r
        FROM invoice_exports WHERE line_no <> 1),
    unquoted AS (
        SELECT *, list_transform(
            [r.a, r.b, r.c, r.d, r.e, r.f, r.g, r.h],
            lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS f
        FROM split)
    SELECT line_id, file_name, if(ok, 'ok', 'malformed') AS status,
           f[1] AS invoice, f[2] AS stock_code, f[3] AS description,
           CASE WHEN f[4] SIMILAR TO '-?[0-9]+' THEN try_cast(f[4] AS BIGINT) END AS quantity,
           CASE WHEN strftime(try_cast(f[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[5] AND f[5] NOT LIKE '0000%'
                THEN try_cast(f[5] AS TIMESTAMP) END AS invoice_date,
           CASE WHEN f[6] SIMILAR TO '-?[0-9]+(\.[0-9]+)?' AND isfinite(try_cast(f[6] AS DOUBLE))
                THEN try_cast(f[6] AS DOUBLE) END AS price,
           CASE WHEN f[7] SIMILAR TO '[0-9]+(\.0)?' THEN try_cast(split_part(f[7], '.', 1) AS BIGINT) END
               AS customer_id,
           f[8] AS country
    FROM unquoted"""

CLEAN_SALES = f"""
    WITH {SALES}, {MOST_FREQUENT_DESCRIPTIONS}
    SELECT sales.* REPLACE (coalesce(description, usual_description, 'UNKNOWN PRODUCT') AS description),
           quantity * price AS revenue
    FROM sales LEFT JOIN usual USING (stock_code)"""

CLEANING_AUDIT = f"""
    WITH once AS (SELECT DISTINCT {NORMALISED} FROM invoice_lines),
    uncancelled AS (FROM once WHERE (invoice LIKE 'C%') IS NOT TRUE),
    counted AS (FROM uncancelled WHERE (quantity <= 0) IS NOT TRUE),
    priced AS (FROM counted WHERE (price <= 0) IS NOT TRUE),
    kept AS (FROM priced ANTI JOIN service_codes USING (stock_code))
    SELECT (SELECT count(*) FROM invoice_lines) AS initial_rows,
           (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM once) AS duplicates_removed,
           (SELECT count(*) FROM once) - (SELECT count(*) FROM uncancelled) AS cancellations_removed,
           (SELECT count(*) FROM uncancelled) - (SELECT count(*) FROM counted) AS quantity_removed,
           (SELECT count(*) FROM counted) - (SELECT count(*) FROM priced) AS price_removed,
           (SELECT count(*) FROM priced) - count(*) AS service_codes_removed,
           count(*) AS final_rows,
           count(*) - count(description) AS descriptions_filled,
           count(*) - count(customer_id) AS guest_rows,
           count(*) FILTER (invoice IS NULL OR stock_code IS NULL) AS null_id_rows,
           100 * count(*) / nullif((SELECT count(*) FROM invoice_lines), 0) AS retention_pct
    FROM kept"""

LATE_DELIVERY_UPSERT = f"""
    WITH lines AS (
        SELECT {NORMALISED} FROM (SELECT 0 AS delivery_no, * FROM invoice_lines UNION ALL FROM invoice_deliveries)),
    once AS (
        SELECT * EXCLUDE (delivery_no), min(delivery_no) AS delivery FROM lines WHERE {IS_SALE} GROUP BY ALL)
    SELECT stock_code, invoice_date::DATE AS demand_date, coalesce(sum(quantity), 0)::BIGINT AS demand,
           count(*) AS line_count, coalesce(sum(quantity) FILTER (delivery > 0), 0)::BIGINT AS late_demand,
           max(delivery) AS last_delivery
    FROM once WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL"""
