"""DuckDB reference queries for :mod:`tillcast.plans.features`."""

from tillcast.plans.inputs_sql import FEATURES, HISTORY, snap_to_zero

_DEMAND_RANGES = "ranges AS (SELECT stock_code, min(demand) AS lo, max(demand) AS hi FROM history GROUP BY ALL)"
_MIN_MAX_SCALED = "coalesce((demand - lo) / nullif(hi - lo, 0), 0)"

LAG_ROLLING_FEATURES = f"WITH {FEATURES} FROM features"

FEATURE_MATRIX = f"""
    WITH {FEATURES}
    SELECT stock_code, demand_date, demand,
           (isodow(demand_date) - 1)::INT AS day_of_week, day(demand_date)::INT AS day_of_month,
           month(demand_date)::INT AS month, year(demand_date)::INT AS year,
           week(demand_date)::INT AS week_of_year, dayofyear(demand_date)::INT AS day_of_year,
           (day_of_week IN (5, 6))::INT AS is_weekend, (day_of_week = 5)::INT AS is_saturday,
           {snap_to_zero("sin(2 * pi() * day_of_week / 7)")} AS sin_dow,
           {snap_to_zero("cos(2 * pi() * day_of_week / 7)")} AS cos_dow,
           {snap_to_zero("sin(2 * pi() * month(demand_date) / 12)")} AS sin_month,
           {snap_to_zero("cos(2 * pi() * month(demand_date) / 12)")} AS cos_month,
           * EXCLUDE (stock_code, demand_date, demand)
    FROM features WHERE trend_index >= 28"""

SCALED_DEMAND = f"""
    WITH {HISTORY}, {_DEMAND_RANGES}
    SELECT stock_code, demand_date, demand, lo AS train_min, hi AS train_max, {_MIN_MAX_SCALED} AS scaled,
           if(hi = lo, lo, demand)::DOUBLE AS restored, ln(1 + demand) AS log_demand, demand::DOUBLE AS log_restored
    FROM demand_history JOIN ranges USING (stock_code)"""

LOOKBACK_SEQUENCES = f"""
    WITH {HISTORY}, {_DEMAND_RANGES}
    SELECT stock_code, demand_date AS target_date,
           list({_MIN_MAX_SCALED}) OVER (PARTITION BY stock_code ORDER BY demand_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
               AS inputs,
           {_MIN_MAX_SCALED} AS target
    FROM history JOIN ranges USING (stock_code) QUALIFY len(inputs) = 30"""
