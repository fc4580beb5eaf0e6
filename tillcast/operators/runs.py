"""Build log entries, comparisons and manifests from training run records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numeric import is_finite
from tillcast.functions.text import sanitise_name
from tillcast.operators.ranking import with_group_row_number

ENTRY_KINDS = ("param", "tag", "metric")

# Run columns that are logged as parameters, and the placeholder for null values.
RUN_PARAMETERS = (
    "model_name",
    "forecast_horizon",
    "lookback_window",
    "training_end_date",
)
MISSING_VALUE = "N/A"

# Holdout metrics that are also logged without a prefix, for dashboards.
HEADLINE_METRICS = ("MAE", "RMSE", "MAPE", "SMAPE")


def _non_null_pairs(column: str, prefix: str) -> Column:
    """Convert an array to ``(name, value)`` pairs, dropping null names and null or NaN values. Never returns null."""

    def has_name_and_value(entry: Column) -> Column:
        value = entry[f"{prefix}_value"]
        has_value = (
            value.isNotNull() & ~F.isnan(value)
            if prefix == "metric"
            else value.isNotNull()
        )
        return entry[f"{prefix}_name"].isNotNull() & has_value

    def to_pair(entry: Column) -> Column:
        return _pair(entry[f"{prefix}_name"], entry[f"{prefix}_value"])

    return F.coalesce(
        F.transform(F.filter(column, has_name_and_value), to_pair), F.array()
    )


def _pair(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("value"))


def _rename_pairs(pairs: Column, rename) -> Column:
    return F.transform(pairs, lambda pair: _pair(rename(pair["name"]), pair["value"]))


def _deduplicate_by_name(pairs: Column) -> Column:
    """Keep the last pair for each name. ``pairs`` is referenced repeatedly, so pass a plain column, not an expression."""
    names = pairs["name"]

    def is_last_occurrence(pair: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(names, index + 2, F.size(pairs)), pair["name"])

    return F.when(F.size(F.array_distinct(names)) == F.size(pairs), pairs).otherwise(
        F.filter(pairs, is_last_occurrence)
    )


def _prefixed_metrics(column: str, prefix: str) -> Column:
    return _rename_pairs(
        _non_null_pairs(column, "metric"),
        lambda name: F.when(name.startswith(prefix), name).otherwise(
            F.concat(F.lit(prefix), F.lower(name))
        ),
    )


def _with_entries(runs: DataFrame) -> DataFrame:
    """Add the ``params``, ``tags`` and ``metrics`` array columns, each deduplicated by name."""
    run_params = (
        _pair(F.lit(name), F.coalesce(F.col(name).cast("string"), F.lit(MISSING_VALUE)))
        for name in RUN_PARAMETERS
    )
    hyperparams = _rename_pairs(
        _non_null_pairs("hyperparameters", "param"),
        lambda name: F.concat(F.lit("param_"), name),
    )
    run_name = F.coalesce(
        "run_name", F.concat_ws("_h", "model_name", "forecast_horizon")
    )
    headline_metrics = F.filter(
        _rename_pairs(_non_null_pairs("holdout_metrics", "metric"), F.upper),
        lambda pair: pair["name"].isin(*HEADLINE_METRICS),
    )
    entries = {
        "params": F.concat(F.array(*run_params), hyperparams),
        "tags": F.concat(
            F.array(_pair(F.lit("run_name"), run_name)),
            _non_null_pairs("run_tags", "tag"),
        ),
        "metrics": F.concat(
            _prefixed_metrics("val_metrics", "val_"),
            _prefixed_metrics("holdout_metrics", "holdout_"),
            headline_metrics,
        ),
    }
    return runs.withColumns(entries).withColumns(
        {name: _deduplicate_by_name(F.col(name)) for name in entries}
    )


def log_entries(runs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Explode each run into one row per parameter, tag or metric, with any ``extra_columns``. Requires no shuffle."""

    def build_entries(kind: str) -> Column:
        def to_entry(pair: Column) -> Column:
            text_value, number_value = (
                (F.lit(None), pair["value"])
                if kind == "metric"
                else (pair["value"], F.lit(None))
            )
            return F.struct(
                F.lit(kind).alias("kind"),
                pair["name"].alias("entry_name"),
                text_value.cast("string").alias("text_value"),
                number_value.cast("double").alias("number_value"),
            )

        return F.transform(f"{kind}s", to_entry)

    entries = F.concat(*map(build_entries, ENTRY_KINDS))
    run_entries = _with_entries(runs).select(
        "run_id", "experiment", *extra_columns, entries.alias("entries")
    )
    # Every run has entries. Using inline_outer stops Spark from evaluating the array again to check it is non-empty.
    return run_entries.select("*", F.inline_outer("entries")).drop("entries")


def summarise_log(entries: DataFrame) -> DataFrame:
    """Return one row per logged run with its name, model, headline metrics and entry counts by kind."""

    def get_entry_value(kind: str, name: str) -> Column:
        value = F.col("number_value" if kind == "metric" else "text_value")
        return F.max(
            F.when((F.col("kind") == kind) & (F.col("entry_name") == name), value)
        ).alias(name.lower())

    return entries.groupBy("experiment", "run_id").agg(
        get_entry_value("tag", "run_name"),
        get_entry_value("param", "model_name"),
        get_entry_value("metric", "val_mae"),
        *(get_entry_value("metric", name) for name in HEADLINE_METRICS),
        *(
            F.count_if(F.col("kind") == kind).alias(f"{kind}_count")
            for kind in ENTRY_KINDS
        ),
    )


def _with_errors(runs: DataFrame) -> DataFrame:
    """Filter out deleted runs and add the last finite MAE reported for the validation and holdout splits."""

    def get_last_mae(split: str) -> Column:
        def is_finite_mae(entry: Column) -> Column:
            return F.lower(entry["metric_name"]).isin(
                "mae", f"{split}_mae"
            ) & is_finite(entry["metric_value"])

        return F.try_element_at(F.filter(f"{split}_metrics", is_finite_mae), F.lit(-1))[
            "metric_value"
        ]

    mae_columns = {f"{split}_mae": get_last_mae(split) for split in ("val", "holdout")}
    return runs.filter(~F.col("is_deleted")).withColumns(mae_columns)


def compare_runs(runs: DataFrame) -> DataFrame:
    """Rank each experiment's active runs by holdout MAE, breaking ties by most recent start time."""
    run_metrics = _with_errors(runs).select(
        "experiment",
        "run_id",
        "model_name",
        "started_at",
        "val_mae",
        "holdout_mae",
        (F.col("holdout_mae") - F.col("val_mae")).alias("generalisation_gap"),
    )
    return with_group_row_number(
        run_metrics,
        "experiment",
        [F.asc_nulls_last("holdout_mae"), F.desc("started_at"), "run_id"],
    )


def best_run_manifests(runs: DataFrame) -> DataFrame:
    """Build a nested manifest for each experiment's best run. Each task shuffles only one run per experiment."""
    scored_runs = _with_errors(runs).filter(F.col("holdout_mae").isNotNull())
    negated_start_time = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("started_at")
    sort_key = F.struct("holdout_mae", negated_start_time, "run_id")
    best_runs = scored_runs.groupBy("experiment").agg(
        F.min_by(F.struct("*"), sort_key).alias("run")
    )
    return _with_entries(best_runs.select("run.*")).select(
        "experiment",
        "run_id",
        F.concat(F.lit("run_"), sanitise_name("run_id")).alias("folder_name"),
        "model_name",
        "forecast_horizon",
        "training_end_date",
        (F.size("params") - len(RUN_PARAMETERS)).alias("parameter_count"),
        "val_mae",
        "holdout_mae",
        *(
            F.map_from_entries(name).alias(name)
            for name in ("params", "metrics", "tags")
        ),
    )
