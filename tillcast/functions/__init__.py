"""Column expressions for text, numbers, dates, forecast error metrics, statistics and stock levels."""
