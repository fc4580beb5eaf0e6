"""Distribution drift in features, demand and predictions between a reference and a current period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import (
    finite_or_null,
    is_finite,
    null_to_zero,
    round_relative,
)
from tillcast.functions.statistics import ks_p_value, mean_shift_pct
from tillcast.operators.distributions import accumulate, accumulate_small_groups
from tillcast.operators.features import (
    demand_feature_names,
    with_lag_and_rolling_features,
    trim_to_lookback,
)
from tillcast.operators.predictions import usable
from tillcast.session import checkpoint
from tillcast.settings import MonitoringPeriods

REFERENCE, CURRENT = PERIODS = ("reference", "current")
MONITORED_FEATURES = ("demand", *demand_feature_names())

MOMENTS = (
    "reference_mean",
    "current_mean",
    "reference_std",
    "current_std",
    "mean_shift_pct",
)
SCORE_NAME = "Wasserstein distance (normed)"

# Feature drift is flagged above this score; dataset drift when at least this share of features has drifted.
DRIFT_THRESHOLD = 0.05
DRIFT_SHARE = 0.5

# Prediction drift is flagged below this p-value.
SIGNIFICANCE = 0.05

# Scores are normalized by the reference standard deviation; this floor handles a constant reference.
MIN_DEVIATION = 0.001

# Estimates round this many times finer than the error tolerance, since values exceed their standard deviation.
GRID_MARGIN = 8


def _is_in_period(period: str) -> Column:
    return F.col("period_name") == period


def filter_to_periods(demand_df: DataFrame, periods: MonitoringPeriods) -> DataFrame:
    """Filter to rows in either period and add ``period_name`` as the first column."""
    demand_date = F.col("demand_date")
    in_reference = demand_date.between(periods.reference_start, periods.reference_end)
    in_current = demand_date.between(periods.current_start, periods.current_end)
    period_name = F.when(in_reference, REFERENCE).otherwise(CURRENT)
    return demand_df.filter(in_reference | in_current).select(
        period_name.alias("period_name"), "*"
    )


def split_periods(
    demand_df: DataFrame, periods: MonitoringPeriods
) -> tuple[DataFrame, DataFrame]:
    """Split demand into reference-period and current-period DataFrames."""
    demand_date = F.col("demand_date")
    return (
        demand_df.filter(
            demand_date.between(periods.reference_start, periods.reference_end)
        ),
        demand_df.filter(
            demand_date.between(periods.current_start, periods.current_end)
        ),
    )


def _features_in_periods(demand_df: DataFrame, periods: MonitoringPeriods) -> DataFrame:
    """Build features before filtering to the periods, so a period's first rows can use earlier history."""
    history_df = demand_df.filter(F.col("demand_date") <= periods.current_end).select(
        "stock_code", "demand_date", "demand"
    )
    return filter_to_periods(
        with_lag_and_rolling_features(
            trim_to_lookback(history_df, periods.reference_start)
        ).drop("trend_index"),
        periods,
    )


def monitored_features(demand_df: DataFrame, periods: MonitoringPeriods) -> DataFrame:
    """Build the monitored features for both periods, replacing null features and non-finite demand with zero."""
    features_df = _features_in_periods(
        demand_df.withColumn("demand", null_to_zero(finite_or_null("demand"))), periods
    )
    return features_df.withColumns(
        {name: null_to_zero(name) for name in MONITORED_FEATURES}
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Unpivot to long format: ``period_name``, ``feature_name`` and ``value``. Features must be finite numbers."""
    return df.unpivot("period_name", list(features), "feature_name", "value")


def count_values(values_df: DataFrame, key: str) -> DataFrame:
    """Count the occurrences of each ``value`` in each period, per ``key``."""
    return values_df.groupBy(key, F.col("value").cast("double").alias("value")).agg(
        *(
            F.count_if(_is_in_period(period)).alias(f"{period}_rows")
            for period in PERIODS
        )
    )


def _ecdf_distance() -> Column:
    """Return the absolute difference between the two empirical CDFs at a value, or null if a period is empty."""
    reference_cdf, current_cdf = (
        F.try_divide(f"{period}_rows_so_far", f"{period}_rows_total")
        for period in PERIODS
    )
    return F.abs(reference_cdf - current_cdf)


def _with_cumulative_counts(
    counts_df: DataFrame, key: str, small_groups: bool = False
) -> DataFrame:
    """Add cumulative sums and totals to value counts. These are sufficient for all the statistics below."""
    weighted_values = {
        f"{period}_mass": F.col("value") * F.col(f"{period}_rows") for period in PERIODS
    }
    measures = [*(f"{period}_rows" for period in PERIODS), *weighted_values]
    if small_groups:
        return accumulate_small_groups(
            counts_df.withColumns(weighted_values), [key], measures
        )
    return accumulate(
        checkpoint(counts_df).withColumns(weighted_values), [key], measures
    )


def _rows(period: str) -> Column:
    return F.sum(f"{period}_rows")


def _mean(period: str) -> Column:
    return F.try_divide(f"{period}_mass_total", f"{period}_rows_total")


def _squared_deviations(period: str) -> Column:
    return F.sum(F.col(f"{period}_rows") * (F.col("value") - _mean(period)) ** 2)


def _sizes_and_moments() -> list[Column]:
    """Build aggregates for each period's row count, mean and sample standard deviation (null for a single row)."""
    agg_fns = {
        "rows": _rows,
        "mean": lambda period: F.max(_mean(period)),
        "std": lambda period: F.sqrt(
            F.try_divide(_squared_deviations(period), _rows(period) - 1)
        ),
    }
    return [
        agg_fn(period).alias(f"{period}_{name}")
        for name, agg_fn in agg_fns.items()
        for period in PERIODS
    ]


def score_drift(
    counts_df: DataFrame,
    key: str,
    threshold: float = DRIFT_THRESHOLD,
    small_groups: bool = False,
) -> DataFrame:
    """Compute the first Wasserstein distance per ``key``, normalized by the reference standard deviation.

    The distance is the area between the periods' empirical CDFs, without binning. Set ``small_groups``
    when groups are known to have low cardinality, to skip the second stage of cumulative sums.
    """
    distance = F.sum(
        null_to_zero(F.col("next_value") - F.col("value")) * _ecdf_distance()
    )
    reference_std = F.sqrt(
        F.try_divide(_squared_deviations(REFERENCE), _rows(REFERENCE))
    )
    score = distance / F.greatest(reference_std, F.lit(MIN_DEVIATION))
    return (
        _with_cumulative_counts(counts_df, key, small_groups)
        .groupBy(key)
        .agg(*_sizes_and_moments(), score.alias("drift_score"))
        .withColumn("drift_detected", null_to_zero("drift_score") > threshold)
    )


def _include_missing_features(
    results_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Ensure every feature has a result row, including features with no values."""
    names = F.explode(F.lit(list(features))).alias("feature_name")
    return (
        results_df.sparkSession.range(1, numPartitions=1)
        .select(names)
        .join(results_df, "feature_name", "left")
    )


def _with_mean_shift(stats_df: DataFrame) -> DataFrame:
    return stats_df.withColumn(
        "mean_shift_pct", mean_shift_pct(F.col("reference_mean"), F.col("current_mean"))
    )


def _compare_feature_values(
    values_df: DataFrame,
    features: Sequence[str],
    threshold: float,
    small_groups: bool = False,
) -> DataFrame:
    scores_df = score_drift(
        count_values(values_df, "feature_name"), "feature_name", threshold, small_groups
    )
    return _include_missing_features(_with_mean_shift(scores_df), features).fillna(
        {"reference_rows": 0, "current_rows": 0, "drift_detected": False}
    )


def compare_features(
    df: DataFrame,
    features: Sequence[str] = MONITORED_FEATURES,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute each feature's exact drift score and :data:`MOMENTS` across all products in a single pass."""
    return _compare_feature_values(unpivot_features(df, features), features, threshold)


def feature_scores(
    df: DataFrame,
    features: Sequence[str] = MONITORED_FEATURES,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    return compare_features(df, features, threshold).drop(*MOMENTS)


def _rounding_error_bound(precision: float) -> Column:
    """Return an upper bound on a score's error, given a relative rounding error of at most ``precision``.

    The distance changes by at most the sum of the periods' mean absolute rounding errors, and the
    standard deviation by at most the reference period's RMS rounding error.
    """
    reference_error, current_error = (
        precision * F.hypot(f"{period}_mean", null_to_zero(f"{period}_std"))
        for period in PERIODS
    )
    reference_std = null_to_zero("reference_std") * F.sqrt(
        1 - F.try_divide(F.lit(1), "reference_rows")
    )
    std_lower_bound = F.greatest(reference_std - reference_error, F.lit(MIN_DEVIATION))
    return (
        reference_error + current_error + F.col("drift_score") * reference_error
    ) / std_lower_bound


def estimated_feature_scores(
    df: DataFrame,
    max_error: float,
    features: Sequence[str] = MONITORED_FEATURES,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Approximate drift scores to within ``max_error`` by rounding values to a logarithmic grid.

    Shuffle and sort volume is bounded by the grid size rather than the number of values. The grid is too
    coarse only for features with a large mean and low variance, which fall back to exact scoring.
    """
    precision = max_error / GRID_MARGIN
    rounded_df = unpivot_features(df, features).withColumn(
        "value", round_relative("value", precision)
    )
    estimates_df = checkpoint(
        _compare_feature_values(rounded_df, features, threshold, small_groups=True)
    )
    within_tolerance = null_to_zero(_rounding_error_bound(precision)) <= max_error
    accepted_df = estimates_df.filter(within_tolerance).drop(*MOMENTS)
    fallback_features = [
        row.feature_name
        for row in estimates_df.filter(~within_tolerance).take(len(features))
    ]
    return (
        accepted_df.unionByName(feature_scores(df, fallback_features, threshold))
        if fallback_features
        else accepted_df
    )


def drift_summary(scores_df: DataFrame, drift_share: float = DRIFT_SHARE) -> DataFrame:
    """Summarize scores in one row: min and max, count and share of drifted features, and a dataset drift flag."""
    drifted_count = F.count_if("drift_detected")
    return scores_df.agg(
        F.count("*").cast("int").alias("features"),
        F.min("drift_score").alias("min_score"),
        F.max("drift_score").alias("max_score"),
        drifted_count.cast("int").alias("drifted_features"),
        (drifted_count / F.count("*")).alias("drifted_share"),
        (drifted_count >= drift_share * F.count("*")).alias("dataset_drift"),
    )


def drift_report(scores_df: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Format scores for reporting: add the test name and threshold, and sort drifted features first."""
    report_df = scores_df.withColumns(
        {"test_name": F.lit(SCORE_NAME), "threshold": F.lit(threshold)}
    )
    return report_df.orderBy(F.desc("drift_detected"), "drift_score", "feature_name")


def shift_statistics(
    df: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Compute each feature's mean and sample standard deviation per period, and its mean shift."""
    agg_exprs = (
        agg_fn(F.when(_is_in_period(period), F.col("value"))).alias(f"{period}_{name}")
        for name, agg_fn in {"mean": F.avg, "std": F.stddev_samp}.items()
        for period in PERIODS
    )
    stats_df = unpivot_features(df, features).groupBy("feature_name").agg(*agg_exprs)
    return _with_mean_shift(_include_missing_features(stats_df, features))


def undefined_feature_counts(
    demand_df: DataFrame, periods: MonitoringPeriods
) -> DataFrame:
    """Count the missing and infinite values that monitoring replaces with zero, per period and feature."""
    is_missing = F.col("value").isNull() | F.isnan("value")
    return (
        unpivot_features(_features_in_periods(demand_df, periods))
        .groupBy("period_name", "feature_name")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_missing).alias("missing_values"),
            F.count_if(~is_missing & ~is_finite("value")).alias("infinite_values"),
            (F.count_if(is_missing) / F.count("*")).alias("missing_share"),
        )
    )


def product_drift_scores(
    demand_df: DataFrame, periods: MonitoringPeriods, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Score daily demand drift for each product present in both periods."""
    counts_df = count_values(
        filter_to_periods(demand_df, periods).withColumnRenamed("demand", "value"),
        "stock_code",
    )
    scores_df = score_drift(counts_df, "stock_code", threshold, small_groups=True)
    return scores_df.filter(F.col("drift_score").isNotNull()).drop(
        "reference_std", "current_std"
    )


def prediction_ks_tests(
    predictions_df: DataFrame,
    reference_window: str,
    current_window: str,
    significance: float = SIGNIFICANCE,
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on each model's predictions in two backtest windows."""
    filtered_df = predictions_df.filter(
        F.col("window_name").isin(reference_window, current_window)
    )
    values_df = usable(filtered_df, "model_name", "window_name").select(
        "model_name",
        F.when(F.col("window_name") == reference_window, REFERENCE)
        .otherwise(CURRENT)
        .alias("period_name"),
        F.col("predicted_demand").alias("value"),
    )
    std_exprs = {
        f"{period}_std": F.when(
            F.col(f"{period}_rows") > 0, null_to_zero(f"{period}_std")
        )
        for period in PERIODS
    }
    stats_df = (
        _with_cumulative_counts(count_values(values_df, "model_name"), "model_name")
        .groupBy("model_name")
        .agg(*_sizes_and_moments(), F.max(_ecdf_distance()).alias("widest_gap"))
        .withColumns(std_exprs)
    )
    results_df = (
        _with_mean_shift(
            predictions_df.select("model_name")
            .distinct()
            .join(stats_df, "model_name", "left")
        )
        .fillna({"reference_rows": 0, "current_rows": 0})
        .withColumn("ks_statistic", null_to_zero("widest_gap"))
        .withColumn(
            "p_value",
            ks_p_value(
                F.col("ks_statistic"), F.col("reference_rows"), F.col("current_rows")
            ),
        )
        .drop("widest_gap")
    )
    has_drifted = F.col("p_value") < significance
    has_empty_period = F.least("reference_rows", "current_rows") == 0
    return results_df.withColumns(
        {
            "p_value": F.round("p_value", 6),
            "drift_detected": has_drifted,
            "status": F.when(has_empty_period, "INSUFFICIENT_DATA")
            .when(has_drifted, "DRIFT_DETECTED")
            .otherwise("STABLE"),
        }
    )
