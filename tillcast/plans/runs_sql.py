"""DuckDB SQL for the results of :mod:`tillcast.plans.runs`."""


def _unnest_entries_sql(column: str, prefix: str) -> str:
    """Build a subquery that unnests an array with positions, dropping null names, null values and NaN metrics."""
    return f"""(
        SELECT run_id, experiment, entry.{prefix}_name AS name, entry.{prefix}_value AS value, position
        FROM (SELECT *, unnest({column}) AS entry, generate_subscripts({column}, 1) AS position FROM forecast_runs)
        WHERE name IS NOT NULL AND value IS NOT NULL {"AND NOT isnan(value)" if prefix == "metric" else ""})"""


def _metrics(period: str) -> str:
    name_sql = f"if(starts_with(name, '{period}_'), name, '{period}_' || lower(name))"
    entries_sql = _unnest_entries_sql(f"{period}_metrics", "metric")
    return f"SELECT run_id, experiment, 'metric', {name_sql}, NULL, value, position FROM {entries_sql}"


def _last_mae_sql(period: str) -> str:
    return f"""(
        SELECT run_id, arg_max(value, position) AS {period}_mae FROM {_unnest_entries_sql(f"{period}_metrics", "metric")}
        WHERE lower(name) IN ('mae', '{period}_mae') AND isfinite(value) GROUP BY run_id)"""


LOG_FORECAST_RUNS = f"""
    WITH entries(run_id, experiment, kind, entry_name, text_value, number_value, position) AS (
        SELECT run_id, experiment, 'param',
               unnest(['model_name', 'forecast_horizon', 'lookback_window', 'training_end_date']),
               unnest([model_name, forecast_horizon::VARCHAR, coalesce(lookback_window::VARCHAR, 'N/A'),
                       coalesce(training_end_date::VARCHAR, 'N/A')]),
               NULL::DOUBLE, 0
        FROM forecast_runs
        UNION ALL
        SELECT run_id, experiment, 'param', 'param_' || name, value, NULL, position
        FROM {_unnest_entries_sql("hyperparameters", "param")}
        UNION ALL
        SELECT run_id, experiment, 'tag', 'run_name',
               coalesce(run_name, model_name || '_h' || forecast_horizon), NULL, 0
        FROM forecast_runs
        UNION ALL SELECT run_id, experiment, 'tag', name, value, NULL, position FROM {_unnest_entries_sql("run_tags", "tag")}
        UNION ALL {_metrics("val")}
        UNION ALL {_metrics("holdout")}
        UNION ALL
        SELECT run_id, experiment, 'metric', upper(name), NULL, value, position
        FROM {_unnest_entries_sql("holdout_metrics", "metric")} WHERE upper(name) IN ('MAE', 'RMSE', 'MAPE', 'SMAPE'))
    SELECT * EXCLUDE (position) FROM entries
    QUALIFY row_number() OVER (PARTITION BY run_id, kind, entry_name ORDER BY position DESC) = 1"""

EXPERIMENT_RUN_COMPARISON = f"""
    SELECT experiment, run_id, model_name, started_at, val_mae, holdout_mae,
           holdout_mae - val_mae AS generalisation_gap,
           (row_number() OVER (PARTITION BY experiment ORDER BY holdout_mae NULLS LAST, started_at DESC, run_id))::INT
               AS place
    FROM forecast_runs LEFT JOIN {_last_mae_sql("val")} USING (run_id) LEFT JOIN {_last_mae_sql("holdout")} USING (run_id)
    WHERE NOT is_deleted"""

BEST_RUN_MANIFESTS = f"""
    SELECT best.experiment, run_id, 'run_' || regexp_replace(run_id, '[^A-Za-z0-9_-]', '_', 'g') AS folder_name,
           best.model_name, forecast_horizon, training_end_date,
           (SELECT count(DISTINCT name) FROM {_unnest_entries_sql("hyperparameters", "param")} given
            WHERE given.run_id = best.run_id)::INT AS parameter_count,
           val_mae, holdout_mae
    FROM ({EXPERIMENT_RUN_COMPARISON}) best JOIN forecast_runs USING (run_id)
    WHERE place = 1 AND holdout_mae IS NOT NULL"""

RUN_LOG_OVERVIEW = f"""
    SELECT experiment, run_id,
           any_value(text_value) FILTER (kind = 'tag' AND entry_name = 'run_name') AS run_name,
           any_value(text_value) FILTER (kind = 'param' AND entry_name = 'model_name') AS model_name,
           any_value(number_value) FILTER (entry_name = 'val_mae') AS val_mae,
           any_value(number_value) FILTER (entry_name = 'MAE') AS mae,
           any_value(number_value) FILTER (entry_name = 'RMSE') AS rmse,
           any_value(number_value) FILTER (entry_name = 'MAPE') AS mape,
           any_value(number_value) FILTER (entry_name = 'SMAPE') AS smape,
           count(*) FILTER (kind = 'param') AS param_count,
           count(*) FILTER (kind = 'tag') AS tag_count,
           count(*) FILTER (kind = 'metric') AS metric_count
    FROM ({LOG_FORECAST_RUNS}) GROUP BY ALL"""
