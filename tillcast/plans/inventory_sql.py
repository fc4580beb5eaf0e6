"""DuckDB SQL for the results of :mod:`tillcast.plans.inventory`."""

from tillcast.plans.inputs_sql import HISTORY_MEANS, snap_to_zero, ceil_units

STOCK_LEVELS = f"""
    profile AS (
        SELECT stock_code, count(*) AS n, sum(p) AS units, avg(p) AS m, stddev_pop(p) AS s
        FROM (SELECT DISTINCT stock_code, forecast_date, greatest(0, predicted_demand) AS p
              FROM holdout_predictions WHERE model_name = 'production' AND isfinite(predicted_demand))
        GROUP BY ALL),
    levels AS (
        SELECT *, {ceil_units("1.644853626951 * s * sqrt(7)")} AS safety_stock,
               {ceil_units("7 * m + safety_stock")} AS reorder_point,
               {ceil_units("21 * m + safety_stock")} AS order_up_to
        FROM profile)"""

_RISKS = f"""
    {STOCK_LEVELS}, {HISTORY_MEANS},
    risks AS (
        SELECT *, {snap_to_zero("m")} AS daily_mean, {snap_to_zero("coalesce(h, m)")} AS history_mean,
               if(history_mean = 0, 1, {snap_to_zero("daily_mean / (history_mean + 0.0001)")}) AS surge_factor,
               if(daily_mean = 0, 0, {snap_to_zero("s / (m + 0.0001)")}) AS variation,
               CASE WHEN surge_factor >= 1.3 OR variation >= 1 THEN 'HIGH'
                    WHEN surge_factor >= 1.1 OR variation >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
        FROM levels LEFT JOIN means USING (stock_code))"""

INVENTORY_PLAN = f"""
    WITH {STOCK_LEVELS},
    names AS (SELECT stock_code, arg_max(description, demand_date) AS latest FROM demand_history GROUP BY ALL)
    SELECT stock_code, coalesce(latest, 'UNKNOWN PRODUCT') AS description, n AS horizon_days, units AS total_forecast,
           m AS daily_mean, s AS daily_std, safety_stock, reorder_point, order_up_to
    FROM levels LEFT JOIN names USING (stock_code)"""

STOCKOUT_RISK = f"""
    WITH {_RISKS} SELECT stock_code, daily_mean, history_mean, surge_factor, variation, risk_level FROM risks"""

STORED_INVENTORY_REPORT = f"""
    SELECT stock_code, description, horizon_days, total_forecast, safety_stock, reorder_point, order_up_to,
           surge_factor, variation, risk_level, count(*) OVER (PARTITION BY risk_level) AS risk_products
    FROM ({INVENTORY_PLAN}) AS levels JOIN ({STOCKOUT_RISK}) AS risks USING (stock_code)"""

STOCKOUT_RISK_SUMMARY = f"""
    WITH {_RISKS}
    SELECT risk_level, count(*) AS products, sum(safety_stock)::BIGINT AS total_safety_stock,
           sum(reorder_point)::BIGINT AS total_reorder_point
    FROM risks GROUP BY ALL"""

REORDER_DECISIONS = f"""
    WITH {STOCK_LEVELS},
    latest AS (
        FROM stock_counts WHERE on_hand IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY counted_at DESC, count_id DESC) = 1)
    SELECT stock_code, safety_stock, reorder_point, order_up_to, on_hand, counted_at,
           CASE WHEN on_hand IS NULL THEN 'NO_COUNT' WHEN on_hand < reorder_point THEN 'REORDER' ELSE 'HEALTHY' END
               AS action,
           CASE action WHEN 'REORDER' THEN order_up_to - on_hand WHEN 'HEALTHY' THEN 0 END AS order_quantity,
           CASE action WHEN 'REORDER' THEN 0 WHEN 'HEALTHY' THEN on_hand - reorder_point END AS buffer_units
    FROM levels LEFT JOIN latest USING (stock_code)"""

# Standard normal quantiles of the service levels.
_SERVICE_LEVEL_Z_SCORES = {
    80: 0.8416212335729143,
    85: 1.0364333894937898,
    90: 1.2815515655446004,
    95: 1.6448536269514722,
    98: 2.0537489106318225,
    99: 2.3263478740408408,
}

INVENTORY_POLICY_GRID = f"""
    WITH {STOCK_LEVELS},
    leads AS (SELECT *, unnest([1, 7, 14, 30]) AS lead_days FROM profile),
    services AS (
        SELECT *, unnest({list(_SERVICE_LEVEL_Z_SCORES)}) AS service_pct, unnest({list(_SERVICE_LEVEL_Z_SCORES.values())}) AS z
        FROM leads),
    choices AS (SELECT *, unnest([7, 14, 30]) AS review_days FROM services)
    SELECT stock_code, lead_days, service_pct, review_days, {ceil_units("z * s * sqrt(lead_days)")} AS safety_stock,
           {ceil_units("lead_days * m + safety_stock")} AS reorder_point,
           {ceil_units("(lead_days + review_days) * m + safety_stock")} AS order_up_to
    FROM choices"""
