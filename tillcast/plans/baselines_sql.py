"""DuckDB SQL equivalents of the jobs in :mod:`tillcast.plans.baselines`."""

from tillcast.plans.inputs_sql import (
    CUTOFF,
    DENSE_DEMAND,
    ERROR_METRICS,
    HISTORY,
    MEAN_ERROR_METRICS,
    SALES,
    WMAPE,
    snap_to_zero,
)

_FLAT_MODELS = "(VALUES ('naive', 1), ('ma_7', 7), ('ma_14', 14), ('ma_28', 28)) models(model_name, memory)"

_STEPS = """
    steps AS (
        SELECT *, last_date + step_no AS forecast_date
        FROM (SELECT stock_code, min(demand_date) AS first_date, max(demand_date) AS last_date, count(*) AS n,
                     unnest(range(1, 31))::INT AS step_no
              FROM history GROUP BY stock_code))"""

INVOICES_TO_LEADERBOARD = f"""
    WITH {SALES}, {DENSE_DEMAND},
    levels AS (
        SELECT stock_code, model_name, avg(demand) AS p
        FROM dense JOIN {_FLAT_MODELS} ON demand_date BETWEEN {CUTOFF} - memory + 1 AND {CUTOFF}
        WHERE stock_code IN (SELECT stock_code FROM daily GROUP BY ALL HAVING count(*) >= 150) GROUP BY ALL),
    scores AS (
        SELECT stock_code, model_name, {ERROR_METRICS}
        FROM levels JOIN (SELECT stock_code, demand AS y FROM dense WHERE demand_date > {CUTOFF}) USING (stock_code)
        GROUP BY ALL)
    SELECT model_name, {MEAN_ERROR_METRICS} FROM scores GROUP BY ALL"""

NAIVE_FORECASTS = f"""
    WITH {HISTORY}, {_STEPS}
    SELECT stock_code, 'naive' AS model_name, forecast_date, step_no, demand::DOUBLE AS predicted_demand
    FROM steps JOIN history USING (stock_code) WHERE age = 1
    UNION ALL
    SELECT stock_code, 'seasonal_naive', forecast_date, step_no, demand
    FROM steps JOIN history USING (stock_code) WHERE age = if(n < 7, 1, 7 - (step_no - 1) % 7)"""

MOVING_AVERAGE_FORECASTS = f"""
    WITH {HISTORY}, {_STEPS},
    averages AS (
        SELECT stock_code, window_days, count(*)::INT AS rows_used, avg(demand) AS predicted_demand
        FROM history JOIN (VALUES (7), (14), (28)) sizes(window_days) ON age <= window_days GROUP BY ALL)
    SELECT stock_code, window_days, forecast_date, rows_used, predicted_demand
    FROM averages JOIN steps USING (stock_code)"""

LINEAR_TREND_FORECAST = f"""
    WITH {HISTORY}, {_STEPS},
    points AS (
        SELECT stock_code, demand::HUGEINT AS y,
               (demand_date - min(demand_date) OVER (PARTITION BY stock_code))::HUGEINT AS t
        FROM history),
    lines AS (
        SELECT stock_code,
               coalesce((count(*) * sum(t * y) - sum(t) * sum(y))
                        / nullif(count(*) * sum(t * t) - sum(t) * sum(t), 0), 0)
                   AS b,
               avg(y) - b * avg(t) AS a
        FROM points GROUP BY stock_code)
    SELECT stock_code, forecast_date, {snap_to_zero("b")} AS slope, {snap_to_zero("a")} AS intercept,
           greatest(0, {snap_to_zero("a + b * (forecast_date - first_date)")}) AS predicted_demand
    FROM lines JOIN steps USING (stock_code)"""

BASELINE_PRODUCT_SCORES = f"""
    WITH forecasts AS (
        SELECT stock_code, model_name, forecast_date AS demand_date, predicted_demand AS p FROM ({NAIVE_FORECASTS})
        UNION ALL
        SELECT stock_code, 'ma_' || window_days, forecast_date, predicted_demand FROM ({MOVING_AVERAGE_FORECASTS}))
    SELECT stock_code, model_name, count(*) AS scored_days, {ERROR_METRICS}, {WMAPE} AS wmape
    FROM forecasts JOIN (SELECT *, demand AS y FROM demand_history) USING (stock_code, demand_date) GROUP BY ALL"""

ROLLING_ORIGIN_BACKTEST = f"""
    WITH windows(window_name, cutoff) AS (
        VALUES ('Window_1', DATE '2011-08-11'), ('Window_2', DATE '2011-09-10'), ('Window_3', DATE '2011-10-10')),
    past AS (
        SELECT *, row_number() OVER (PARTITION BY window_name, stock_code ORDER BY demand_date DESC) AS age
        FROM demand_history JOIN windows ON demand_date <= cutoff),
    levels AS (
        SELECT window_name, cutoff, stock_code, model_name, avg(demand) AS predicted_demand
        FROM past JOIN {_FLAT_MODELS} ON age <= memory GROUP BY ALL)
    SELECT window_name, demand_date AS forecast_date, stock_code, model_name, demand::DOUBLE AS actual_demand,
           predicted_demand
    FROM levels JOIN demand_history USING (stock_code) WHERE demand_date BETWEEN cutoff + 1 AND cutoff + 30"""
