"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries define each job's expected output and favour readability over scalability. They are only
run by the tests, which compare their results with the job output.
"""

CUTOFF = "DATE '2011-11-09'"


def trim_whitespace(column: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g')"


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def snap_to_zero(expr: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def ceil_units(expr: str) -> str:
    return f"ceil(round({expr}, 6))::BIGINT"


NORMALISED = f"* REPLACE (upper({trim_whitespace('invoice')}) AS invoice, upper({trim_whitespace('stock_code')}) AS stock_code)"

IS_SALE = """
    (invoice LIKE 'C%' OR quantity <= 0 OR price <= 0 OR stock_code IN (SELECT stock_code FROM service_codes))
    IS NOT TRUE"""

SALES = f"""
    sales AS (SELECT DISTINCT * FROM (SELECT {NORMALISED} FROM invoice_lines) WHERE {IS_SALE})"""

MOST_FREQUENT_DESCRIPTIONS = """
    usual AS (
        SELECT stock_code, description AS usual_description
        FROM sales WHERE description IS NOT NULL AND stock_code IS NOT NULL
        GROUP BY stock_code, description
        QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1)"""

DENSE_DEMAND = """
    daily AS (
        SELECT stock_code, invoice_date::DATE AS demand_date, sum(quantity) AS demand
        FROM sales WHERE stock_code IS NOT NULL AND invoice_date IS NOT NULL GROUP BY ALL),
    calendar AS (
        SELECT unnest(generate_series(min(demand_date), max(demand_date), INTERVAL 1 DAY))::DATE AS demand_date
        FROM daily),
    dense AS (
        SELECT stock_code, demand_date, coalesce(demand, 0)::BIGINT AS demand
        FROM (SELECT stock_code, unnest((SELECT list(demand_date) FROM calendar)) AS demand_date
              FROM (SELECT DISTINCT stock_code FROM daily))
        LEFT JOIN daily USING (stock_code, demand_date))"""

HISTORY = f"""
    history AS (
        SELECT stock_code, demand_date, demand,
               row_number() OVER (PARTITION BY stock_code ORDER BY demand_date DESC) AS age
        FROM demand_history WHERE demand_date <= {CUTOFF})"""

HISTORY_MEANS = f"""
    means AS (SELECT stock_code, avg(demand) AS h FROM demand_history WHERE demand_date <= {CUTOFF} GROUP BY ALL)"""

_WINDOW_FRAMES = {
    w: f"(in_order ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)" for w in (7, 14, 28)
}

DEMAND_FEATURES = ",\n".join(
    [f"(lag(demand, {k}) OVER in_order)::DOUBLE AS lag_{k}" for k in (1, 7, 14, 21, 28)]
    + [
        f"avg(demand) OVER {frame} AS rolling_mean_{w}"
        for w, frame in _WINDOW_FRAMES.items()
    ]
    + [
        f"coalesce(stddev_samp(demand) OVER {frame}, 0) AS rolling_std_{w}"
        for w, frame in _WINDOW_FRAMES.items()
    ]
)

FEATURES = f"""
    features AS (
        SELECT stock_code, demand_date, demand, row_number() OVER in_order - 1 AS trend_index, {DEMAND_FEATURES}
        FROM demand_history WINDOW in_order AS (PARTITION BY stock_code ORDER BY demand_date))"""

# Error metrics for prediction p against actual demand y.
MAE = "avg(abs(y - p))"
RMSE = "sqrt(avg((y - p) * (y - p)))"
MAPE = "coalesce(100 * avg(abs(y - p) / y) FILTER (y > 0), 0)"
SMAPE = "100 * avg(2 * abs(y - p) / (abs(y) + abs(p) + 1e-8))"
WMAPE = """
    CASE WHEN sum(abs(y)) > 0 THEN 100 * sum(abs(y - p)) / (sum(abs(y)) + 1e-8)
         WHEN bool_and(p = 0) THEN 0 ELSE 100 END"""
ERROR_METRICS = f"{MAE} AS mae, {RMSE} AS rmse, {MAPE} AS mape, {SMAPE} AS smape"
MEAN_ERROR_METRICS = "count(*) AS products, avg(mae) AS mae, avg(rmse) AS rmse, avg(mape) AS mape, avg(smape) AS smape"


def select_valid_predictions(table: str) -> str:
    """Build a subquery of deduplicated rows where prediction p and actual demand y are both finite."""
    return f"""(
        SELECT DISTINCT *, actual_demand AS y, predicted_demand AS p FROM {table}
        WHERE isfinite(actual_demand) AND isfinite(predicted_demand))"""


def join_model_predictions(table: str, left_model: str, right_model: str) -> str:
    """Join two models by product-day where predictions a and s and the left model's actual demand y are finite."""
    return f"""(
        SELECT DISTINCT stock_code, forecast_date,
               one.actual_demand AS y, one.predicted_demand AS a, other.predicted_demand AS s
        FROM {table} one JOIN {table} other USING (stock_code, forecast_date)
        WHERE one.model_name = '{left_model}' AND other.model_name = '{right_model}'
          AND isfinite(one.actual_demand) AND isfinite(one.predicted_demand) AND isfinite(other.predicted_demand))"""


VALIDATION_PREDICTIONS = (
    "(SELECT * FROM backtest_predictions WHERE window_name = 'Window_3')"
)
