"""DuckDB SQL for the results of :mod:`tillcast.plans.planner`."""

from tillcast.plans.inputs_sql import (
    CUTOFF,
    HISTORY_MEANS,
    finite_or_null,
    snap_to_zero,
    ceil_units,
)

VALID_FORECASTS = f"""
    usable AS (
        SELECT *, row_number() OVER (PARTITION BY model_name, stock_code ORDER BY forecast_date) AS step
        FROM (SELECT DISTINCT model_name, stock_code, forecast_date, predicted_demand AS p,
                     {finite_or_null("actual_demand")} AS y
              FROM holdout_predictions WHERE isfinite(predicted_demand)))"""

PUBLISH_MODEL_PREDICTIONS = f"""
    SELECT DISTINCT model_name, stock_code, forecast_date,
           {finite_or_null("actual_demand")} AS actual_demand, {finite_or_null("predicted_demand")} AS predicted_demand
    FROM holdout_predictions
    WHERE model_name IN ('production', 'additive', 'sequence', 'boosted', 'baseline', 'retired')"""

FORECAST_HORIZON_SUMMARY = f"""
    WITH {VALID_FORECASTS}, {HISTORY_MEANS}
    SELECT model_name, stock_code, horizon_days, count(*)::INT AS forecast_days, max(forecast_date) AS last_date,
           {snap_to_zero("sum(p)")} AS total_forecast, {snap_to_zero("avg(p)")} AS daily_mean,
           {snap_to_zero("coalesce(stddev_samp(p), 1)")} AS daily_std, coalesce(max(h), daily_mean) AS history_mean
    FROM usable JOIN (VALUES (7), (14), (21), (28), (30)) horizons(horizon_days) ON step <= horizon_days
    LEFT JOIN means USING (stock_code) GROUP BY model_name, stock_code, horizon_days"""

HORIZON_STOCK_LEVELS = f"""
    SELECT model_name, stock_code, horizon_days,
           {ceil_units("1.644853626951 * daily_std * sqrt(7)")} AS safety_stock,
           {ceil_units("7 * m + safety_stock")} AS reorder_point,
           {ceil_units("21 * m + safety_stock")} AS order_up_to,
           if(h = 0, 1, m / (h + 0.0001)) AS surge_factor, if(m = 0, 0, daily_std / (m + 0.0001)) AS variation,
           CASE WHEN surge_factor >= 1.3 OR variation >= 1 THEN 'HIGH'
                WHEN surge_factor >= 1.1 OR variation >= 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
    FROM (SELECT *, greatest(0, daily_mean) AS m, greatest(0, history_mean) AS h FROM ({FORECAST_HORIZON_SUMMARY}))"""

FORECAST_WEEKLY_ROLLUP = f"""
    WITH {VALID_FORECASTS}
    SELECT model_name, stock_code, isoyear(forecast_date)::INT AS iso_year, week(forecast_date)::INT AS iso_week,
           min(forecast_date) AS start_date, max(forecast_date) AS end_date, count(*)::INT AS day_count,
           sum(p) AS predicted_total, sum(y) AS actual_total
    FROM usable GROUP BY ALL"""

FORECAST_BAND_WITH_HISTORY = f"""
    WITH {VALID_FORECASTS},
    production AS (
        SELECT *, 1.2816 * greatest(2, stddev_samp(p) OVER (PARTITION BY stock_code)) AS d
        FROM usable WHERE model_name = 'production' AND stock_code IN (SELECT stock_code FROM demand_history))
    SELECT stock_code, 'forecast' AS row_kind, forecast_date AS series_date, y AS actual_demand,
           p AS predicted_demand, greatest(0, p - d) AS lower_bound, p + d AS upper_bound
    FROM production
    UNION ALL
    SELECT stock_code, 'history', demand_date, demand, NULL, NULL, NULL
    FROM demand_history
    WHERE demand_date BETWEEN '2011-09-10' AND {CUTOFF} AND stock_code IN (SELECT stock_code FROM production)"""
