"""DuckDB SQL equivalents of the :mod:`tillcast.streaming.monitoring` outputs after all input has been processed."""

from tillcast.plans.inventory_sql import STOCK_LEVELS
from tillcast.plans.monitoring_sql import DRIFT_SCORES

STREAM_WEEKLY_DRIFT = f"""
    WITH weeks AS (
        SELECT unnest(generate_series(DATE '2011-08-12', DATE '2011-11-07', INTERVAL 7 DAY))::DATE AS label),
    samples AS (
        SELECT label, demand_date <= '2011-08-11' AS is_reference, demand AS value
        FROM demand_history JOIN weeks
          ON demand_date BETWEEN '2011-01-01' AND '2011-08-11'
          OR demand_date BETWEEN label AND least(label + 6, DATE '2011-11-07')),
    {DRIFT_SCORES}
    SELECT label AS week_start, m AS current_rows, current_mean, drift_score, drifted AS drift_detected
    FROM scores WHERE m > 0"""

STREAM_REORDER_ALERTS = f"""
    WITH {STOCK_LEVELS}
    SELECT DISTINCT count_id, stock_code, counted_at, on_hand, reorder_point, order_up_to - on_hand AS order_quantity
    FROM stock_counts JOIN levels USING (stock_code) WHERE on_hand < reorder_point"""
