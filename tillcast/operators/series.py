"""Demand series packed into one row per product, the input format for all forecasters.

A packed series has a ``history`` to train on and ``targets`` to forecast, both arrays of
``(demand_date, demand)`` sorted by date. A product has at most one row per day, so array size is bounded
by the date range: ten years take about 100 kB, regardless of catalogue size. Packing requires one
shuffle, after which any number of models can be fitted, validated and scored without another.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName, as_column, explode_named_values
from tillcast.operators.catalogue import active_days, filter_selected_products
from tillcast.operators.daily_demand import repartition_by_product
from tillcast.operators.splits import split_at
from tillcast.settings import ProductScope


def pack_series(demand: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate to one row per product: ``history`` up to ``cutoff``, ``targets`` after it, and ``active_days``."""
    point = F.struct("demand_date", F.col("demand").cast("double").alias("demand"))
    is_history = F.col("demand_date") <= cutoff
    return (
        repartition_by_product(demand)
        .groupBy("stock_code")
        .agg(
            F.sort_array(F.collect_list(F.when(is_history, point))).alias("history"),
            F.sort_array(F.collect_list(F.when(~is_history, point))).alias("targets"),
            active_days().alias("active_days"),
        )
    )


def pack_history(demand: DataFrame, cutoff: date, horizon: int) -> DataFrame:
    """Pack the history up to ``cutoff`` with ``horizon`` days of targets. Rows after the cutoff are not read."""
    history, _ = split_at(demand, cutoff)
    return with_horizon_targets(pack_series(history, cutoff), horizon)


def pack_eligible(demand: DataFrame, cutoff: date, scope: ProductScope) -> DataFrame:
    return pack_series(filter_selected_products(demand, scope), cutoff).filter(
        F.col("active_days") >= scope.min_active_days
    )


def eligible_timelines(demand: DataFrame, scope: ProductScope) -> DataFrame:
    """Return each eligible product's dates and demand as two parallel arrays.

    This format is compact to store and cheap to split with :func:`split_timelines_at`.
    """
    return pack_eligible(demand, date.max, scope).select(
        "stock_code", "history.demand_date", "history.demand"
    )


def split_timelines_at(timelines: DataFrame, cutoff: date) -> DataFrame:
    """Convert the output of :func:`eligible_timelines` to packed series with ``history`` up to ``cutoff``."""
    points = F.arrays_zip("demand_date", "demand")
    history = F.filter(points, lambda point: point["demand_date"] <= cutoff).alias(
        "history"
    )
    targets = F.filter(points, lambda point: point["demand_date"] > cutoff).alias(
        "targets"
    )
    # Use inline because a plain projection would be re-evaluated in every downstream filter.
    return timelines.select("stock_code", F.inline(F.array(F.struct(history, targets))))


def keep_recent(
    demand: DataFrame, cutoff: date, lookback_rows: int, end_date: date | None = None
) -> DataFrame:
    """Return each product's last ``lookback_rows`` rows up to ``cutoff``, plus later rows up to ``end_date`` if set.

    Spark applies the limit before the shuffle, so models with a short lookback shuffle little data.
    """
    history, holdout = split_at(demand, cutoff)
    recency_rank = F.row_number().over(
        Window.partitionBy("stock_code").orderBy(F.desc("demand_date"))
    )
    recent = (
        history.withColumn("age", recency_rank)
        .filter(F.col("age") <= lookback_rows)
        .drop("age")
    )
    return (
        recent
        if end_date is None
        else recent.unionByName(holdout.filter(F.col("demand_date") <= end_date))
    )


def filter_history_longer_than(series: DataFrame, num_rows: int) -> DataFrame:
    return series.filter(F.size("history") > num_rows)


def last_history_date() -> Column:
    return F.try_element_at("history", F.lit(-1))["demand_date"]


def assert_no_holdout_leakage(series: DataFrame, cutoff: date) -> DataFrame:
    """Add a lazy check that fails the query if any history contains dates after ``cutoff``."""
    error_message = F.concat(
        F.lit(f"Training data is dated after the cutoff {cutoff} for product "),
        "stock_code",
    )
    history = F.when(
        last_history_date() > cutoff, F.raise_error(error_message)
    ).otherwise(F.col("history"))
    return series.withColumn("history", history)


def last_values(values: Column, count: int) -> Column:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)


def with_horizon_targets(series: DataFrame, horizon: int) -> DataFrame:
    """Set ``targets`` to the ``horizon`` days after each history, with null demand where it is unknown."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one day, not {horizon}")

    def build_target(step: Column) -> Column:
        target_date = F.date_add(last_history_date(), step)
        actual_demand = F.get(
            "targets.demand",
            (F.array_position("targets.demand_date", target_date) - 1).cast("int"),
        )
        return F.struct(target_date.alias("demand_date"), actual_demand.alias("demand"))

    targets = F.transform(F.sequence(F.lit(1), F.lit(horizon)), build_target)
    return series.withColumn(
        "targets", F.when(F.size("history") > 0, targets).otherwise(F.array())
    )


def limit_to_horizon(series: DataFrame, horizon: int) -> DataFrame:
    """Keep targets within ``horizon`` days of the last history date, and drop series left with none."""
    targets = F.filter(
        "targets",
        lambda point: F.datediff(point["demand_date"], last_history_date()) <= horizon,
    )
    return series.withColumn("targets", targets).filter(F.size("targets") > 0)


def split_validation_targets(series: DataFrame, validation_rows: int) -> DataFrame:
    """Move the last ``validation_rows`` history rows into ``targets``, discarding the existing targets."""
    train_rows = F.size("history") - validation_rows
    return filter_history_longer_than(series, validation_rows).withColumns(
        {
            "history": F.slice("history", 1, F.greatest(train_rows, F.lit(0))),
            "targets": last_values(F.col("history"), validation_rows),
        }
    )


def build_backtest_series(
    series: DataFrame, cutoffs: Mapping[str, date], horizon: int
) -> DataFrame:
    """Return one series per product and ``window_name``, splitting the history at that window's cutoff."""
    cutoff_literals = {
        name: F.lit(cutoff_date) for name, cutoff_date in cutoffs.items()
    }
    windows = series.select(
        "*", explode_named_values("window_name", "cutoff", cutoff_literals)
    )
    cutoff = F.col("cutoff")
    history = F.filter("history", lambda point: point["demand_date"] <= cutoff)
    targets = F.filter(
        "history",
        lambda point: F.datediff(point["demand_date"], cutoff).between(1, horizon),
    )
    return windows.withColumns({"history": history, "targets": targets}).drop("cutoff")


def drop_history(series: DataFrame) -> DataFrame:
    """Replace ``history`` with its length, ``history_rows``. Use after the forecasts have been added."""
    return series.withColumn("history_rows", F.size("history")).drop("history")


def explode_targets(
    series: DataFrame,
    values: Mapping[str, ColumnOrName],
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return one row per target with ``forecast_date``, ``actual_demand`` and an element of each ``values`` array."""
    arrays = {
        "forecast_date": "targets.demand_date",
        "actual_demand": "targets.demand",
        **values,
    }
    arrays_df = series.select(
        "stock_code",
        *keep,
        *(as_column(array).alias(name) for name, array in arrays.items()),
    )
    return arrays_df.select(
        *arrays_df.columns[: -len(arrays)], F.inline(F.arrays_zip(*arrays))
    )


def explode_model_forecasts(
    series: DataFrame, models: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode per-model prediction arrays into one row per model and target, skipping null forecasts."""
    unpivoted = series.select(
        "*",
        explode_named_values(
            "model_name", "predictions", {name: F.col(name) for name in models}
        ),
    )
    forecasts = unpivoted.filter(F.col("predictions").isNotNull())
    return explode_targets(
        forecasts, {"predicted_demand": "predictions"}, keep=[*keep, "model_name"]
    )
