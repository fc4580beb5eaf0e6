"""DuckDB SQL for the results of :mod:`tillcast.plans.retraining`."""

from tillcast.plans.monitoring_sql import feature_scores

_IS_ELIGIBLE = """
    stock_code IN (SELECT stock_code FROM demand_history WHERE demand > 0 GROUP BY ALL HAVING count(*) >= 150)"""

RETRAINING_DRIFT_GATE = f"""
    WITH {feature_scores("2011-10-10", _IS_ELIGIBLE)},
    summary AS (
        SELECT unnest([false, true]) AS force_tuning, min(drift_score) AS min_score, max(drift_score) AS max_score,
               (count(*) FILTER (drifted))::INT AS drifted_features
        FROM feature_scores)
    SELECT *, drifted_features >= 6 AS dataset_drift, dataset_drift OR force_tuning AS tuning_executed FROM summary"""
