"""Declared schemas of the input tables, as DDL strings."""

# The raw sales ledger, one row per invoice line. All columns are nullable, and rows may be duplicated.
INVOICE_LINES = (
    "invoice string, stock_code string, description string, quantity bigint, "
    "invoice_date timestamp_ntz, price double, customer_id bigint, country string"
)

# Invoice lines received after the initial ledger load, in numbered deliveries.
INVOICE_DELIVERIES = f"delivery_no int, {INVOICE_LINES}"

# Unparsed CSV exports, one row per line of text. Line 1 of each file is its header.
INVOICE_EXPORTS = "line_id bigint, file_name string, line_no int, line_text string"

# Stock codes that are not merchandise: postage, fees, corrections.
SERVICE_CODES = "stock_code string"

SHOP_HOLIDAYS = "holiday_date date, holiday_name string"

# At most one row per product and day, so the length of a product's time series is bounded by the date range.
DEMAND_HISTORY = (
    "demand_date date, stock_code string, description string, demand bigint"
)

# Restated daily demand that has not been validated yet.
DEMAND_UPLOADS = "upload_id bigint, demand_date date, stock_code string, demand double"

# Stored forecasts. May contain exact duplicates from retried writes.
_PREDICTION_FIELDS = "forecast_date date, stock_code string, model_name string, actual_demand double, predicted_demand double"
BACKTEST_PREDICTIONS = f"window_name string, {_PREDICTION_FIELDS}"
HOLDOUT_PREDICTIONS = f"{_PREDICTION_FIELDS}, lower_bound double, upper_bound double"

# Warehouse stock counts. May contain exact duplicates from redelivery.
STOCK_COUNTS = (
    "count_id bigint, stock_code string, counted_at timestamp_ntz, on_hand bigint"
)

# Manually entered customer profiles to be scored for churn.
CHURN_REQUESTS = "request_id bigint, recency int, frequency bigint, monetary double, avg_order_value double"

# Metadata and metrics reported by training runs.
_METRIC_LIST = "array<struct<metric_name: string, metric_value: double>>"
FORECAST_RUNS = (
    "run_id string, experiment string, started_at timestamp_ntz, is_deleted boolean, run_name string, "
    "model_name string, forecast_horizon int, lookback_window int, training_end_date date, "
    "hyperparameters array<struct<param_name: string, param_value: string>>, "
    f"val_metrics {_METRIC_LIST}, holdout_metrics {_METRIC_LIST}, "
    "run_tags array<struct<tag_name: string, tag_value: string>>"
)

TABLES = {
    "invoice_lines": INVOICE_LINES,
    "clean_sales": INVOICE_LINES,
    "invoice_deliveries": INVOICE_DELIVERIES,
    "invoice_exports": INVOICE_EXPORTS,
    "service_codes": SERVICE_CODES,
    "shop_holidays": SHOP_HOLIDAYS,
    "demand_history": DEMAND_HISTORY,
    "demand_uploads": DEMAND_UPLOADS,
    "backtest_predictions": BACKTEST_PREDICTIONS,
    "holdout_predictions": HOLDOUT_PREDICTIONS,
    "stock_counts": STOCK_COUNTS,
    "churn_requests": CHURN_REQUESTS,
    "forecast_runs": FORECAST_RUNS,
}
