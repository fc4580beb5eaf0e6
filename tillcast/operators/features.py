"""Forecasting features, each computed only from earlier rows of the same product.

Lags and windows are row-based, so missing dates are skipped rather than filled.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.dates import calendar_features
from tillcast.functions.numeric import min_max_inverse, min_max_scale, clip_negative

LAGS = (1, 7, 14, 21, 28)
ROLLING_WINDOWS = (7, 14, 28)


def demand_feature_names(
    lags: Sequence[int] = LAGS, windows: Sequence[int] = ROLLING_WINDOWS
) -> list[str]:
    return [f"lag_{k}" for k in lags] + [
        f"rolling_{stat}_{w}" for stat in ("mean", "std") for w in windows
    ]


def trim_to_lookback(
    demand_df: DataFrame, start_date: date, lookback: int = max(*LAGS, *ROLLING_WINDOWS)
) -> DataFrame:
    """Drop rows too old to contribute to any feature on or after ``start_date``.

    This reuses the sort the features already require and avoids computing them over years of older history.
    """
    last_dependent_date = F.lead("demand_date", lookback).over(
        Window.partitionBy("stock_code").orderBy("demand_date")
    )
    is_used = F.coalesce(last_dependent_date >= start_date, F.lit(True))
    return demand_df.withColumn("is_used", is_used).filter("is_used").drop("is_used")


def with_lag_and_rolling_features(
    demand_df: DataFrame,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Add ``trend_index``, lags, and rolling means and sample standard deviations in one shuffle and one sort.

    Rolling statistics are computed from sums of lag columns, which is twice as fast as sliding window
    frames. Values are centered on ``lag_1``, so large values lose no precision and a constant window has
    a standard deviation of exactly zero. Each window extends the sums of the next shorter one, which
    keeps the generated code small enough for the JVM to compile.
    """
    if min(*lags, *windows) < 1:
        raise ValueError(
            "Lags and windows must be at least 1, or a feature would see its own day"
        )
    over_clause = "OVER (PARTITION BY stock_code ORDER BY demand_date)"
    offsets = range(1, max(windows) + 1)
    lag_exprs = [
        f"lag(units, {k}) {over_clause} AS lag_{k}" for k in sorted({*lags, *offsets})
    ]
    features_df = (
        demand_df.selectExpr("*", "double(demand) AS units")
        .selectExpr(
            "*", f"bigint(row_number() {over_clause} - 1) AS trend_index", *lag_exprs
        )
        .selectExpr(
            "*",
            "0D AS sum",
            "0D AS squares",
            *(f"coalesce(lag_{k} - lag_1, 0) AS shift_{k}" for k in offsets),
        )
    )
    for prev_w, w in pairwise(sorted({0, *windows})):
        centered_cols = [f"shift_{k}" for k in offsets[prev_w:w]]
        sum_exprs = {
            "n": f"double(least(trend_index, {w}))",
            "sum": " + ".join(["sum", *centered_cols]),
            "squares": " + ".join(
                ["squares", *(f"{column} * {column}" for column in centered_cols)]
            ),
        }
        features_df = features_df.withColumns(
            {name: F.expr(sql) for name, sql in sum_exprs.items()}
        ).selectExpr(
            "*",
            f"(lag_1 * n + sum) / greatest(n, 1) AS rolling_mean_{w}",
            f"sqrt(abs(squares * n - sum * sum) / greatest(n * (n - 1), 1)) AS rolling_std_{w}",
        )
    return features_df.select(
        *demand_df.columns, "trend_index", *demand_feature_names(lags, windows)
    )


def build_training_matrix(
    demand_df: DataFrame,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Build calendar and demand features for product-days with enough history for every lag."""
    calendar_cols = [
        feature.alias(name)
        for name, feature in calendar_features(F.col("demand_date")).items()
    ]
    return (
        with_lag_and_rolling_features(demand_df, lags, windows)
        .filter(F.col("trend_index") >= max(lags))
        .select(
            *demand_df.columns,
            *calendar_cols,
            "trend_index",
            *demand_feature_names(lags, windows),
        )
    )


def scale_by_history(demand_df: DataFrame, cutoff: date) -> DataFrame:
    """Add min-max scaled demand (fitted per product up to ``cutoff``), log demand, and both inverse transforms.

    Later rows use the same range and may fall outside [0, 1]. Products without history are dropped.
    """
    units = F.col("demand")
    train_units = F.when(F.col("demand_date") <= cutoff, units)
    window = Window.partitionBy("stock_code")
    train_min = F.col("train_min")
    train_max = F.col("train_max")
    scaled = min_max_scale(units, train_min, train_max)
    return (
        demand_df.withColumns(
            {
                "train_min": F.min(train_units).over(window),
                "train_max": F.max(train_units).over(window),
            }
        )
        .filter(train_min.isNotNull())
        .withColumns(
            {
                "scaled": scaled,
                "restored": min_max_inverse(scaled, train_min, train_max),
                "log_demand": F.log1p(units),
                "log_restored": clip_negative(F.expm1(F.log1p(units))),
            }
        )
    )


def scaled_series(series_df: DataFrame) -> DataFrame:
    """Min-max scale the demand in each ``history`` array, adding ``lowest``, ``highest`` and ``scaled``."""
    bounds_df = series_df.withColumns(
        {
            "lowest": F.array_min("history.demand"),
            "highest": F.array_max("history.demand"),
        }
    )
    scaled = F.transform(
        "history.demand",
        lambda units: min_max_scale(units, F.col("lowest"), F.col("highest")),
    )
    return bounds_df.withColumn("scaled", scaled)


def lookback_windows(scaled_df: DataFrame, lookback: int) -> DataFrame:
    """Build sliding-window examples from scaled series: ``lookback`` consecutive ``inputs`` and the next ``target``."""
    index = F.col("index")
    return (
        scaled_df.filter(F.size("history") > lookback)
        .withColumn(
            "index", F.explode(F.sequence(F.lit(lookback), F.size("history") - 1))
        )
        .select(
            "stock_code",
            F.col("history")[index]["demand_date"].alias("target_date"),
            F.slice("scaled", index - lookback + 1, lookback).alias("inputs"),
            F.col("scaled")[index].alias("target"),
        )
    )
