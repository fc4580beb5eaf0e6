"""DuckDB SQL for the results of :mod:`tillcast.plans.monitoring`."""

from tillcast.plans.evaluation_sql import BLEND_PERFORMANCE_REVIEW
from tillcast.plans.inputs_sql import FEATURES

_DERIVED_FEATURES = [f"lag_{k}" for k in (1, 7, 14, 21, 28)] + [
    f"rolling_{s}_{w}" for s in ("mean", "std") for w in (7, 14, 28)
]
_FEATURE_NAMES = ["demand", *_DERIVED_FEATURES]
_MEAN_SHIFT_PCT = (
    "100 * abs(current_mean - reference_mean) / (abs(reference_mean) + 1e-8)"
)

# CTEs over samples(label, is_reference, value) that score drift per label from the reference and current ECDFs.
DRIFT_SCORES = """
    curves AS (
        SELECT label, value, lead(value) OVER rising AS next_value,
               abs(sum(r) OVER rising / nullif(sum(r) OVER whole, 0)
                   - sum(c) OVER rising / nullif(sum(c) OVER whole, 0))
                   AS gap
        FROM (SELECT label, value, count(*) FILTER (is_reference) AS r, count(*) FILTER (NOT is_reference) AS c
              FROM samples GROUP BY ALL)
        WINDOW whole AS (PARTITION BY label), rising AS (PARTITION BY label ORDER BY value)),
    scores AS (
        SELECT *, area / greatest(0.001, deviation) AS drift_score, coalesce(drift_score > 0.05, false) AS drifted
        FROM (SELECT label, sum(coalesce(next_value - value, 0) * gap) AS area, max(gap) AS widest
              FROM curves GROUP BY ALL)
        JOIN (SELECT label, count(*) FILTER (is_reference) AS n, count(*) FILTER (NOT is_reference) AS m,
                     avg(value) FILTER (is_reference) AS reference_mean,
                     avg(value) FILTER (NOT is_reference) AS current_mean,
                     stddev_samp(value) FILTER (is_reference) AS reference_std,
                     stddev_samp(value) FILTER (NOT is_reference) AS current_std,
                     stddev_pop(value) FILTER (is_reference) AS deviation
              FROM samples GROUP BY ALL) USING (label))"""


def feature_scores(
    reference_end: str = "2011-08-11", product_filter: str = "true"
) -> str:
    """Build the ``feature_scores`` CTE with each feature's drift for the products matching ``product_filter``."""
    return f"""
        {FEATURES},
        samples AS (
            SELECT unnest({_FEATURE_NAMES}) AS label, demand_date <= '{reference_end}' AS is_reference,
                   unnest([{", ".join(f"coalesce({name}, 0)" for name in _FEATURE_NAMES)}]) AS value
            FROM features WHERE demand_date BETWEEN '2011-01-01' AND '2011-11-07' AND {product_filter}),
        {DRIFT_SCORES},
        feature_scores AS (FROM (SELECT unnest({_FEATURE_NAMES}) AS label) LEFT JOIN scores USING (label))"""


MONITORING_DATASET = f"""
    WITH {FEATURES}
    SELECT if(demand_date <= '2011-08-11', 'reference', 'current') AS period_name, stock_code, demand_date, demand,
           {", ".join(f"coalesce({name}, 0) AS {name}" for name in _DERIVED_FEATURES)}
    FROM features WHERE demand_date BETWEEN '2011-01-01' AND '2011-11-07'"""

FEATURE_DRIFT = f"""
    WITH {feature_scores()}
    SELECT label AS feature_name, coalesce(n, 0) AS reference_rows, coalesce(m, 0) AS current_rows, drift_score,
           coalesce(drifted, false) AS drift_detected
    FROM feature_scores"""

FEATURE_SHIFT_STATISTICS = f"""
    WITH {feature_scores()}
    SELECT label AS feature_name, reference_mean, current_mean, reference_std, current_std, {_MEAN_SHIFT_PCT} AS mean_shift_pct
    FROM feature_scores"""

FEATURE_COMPLETENESS = f"""
    WITH {FEATURES}
    SELECT period_name, feature_name, count(*) AS total_rows, count(*) - count(value) AS missing_values,
           count(*) FILTER (isinf(value)) AS infinite_values, 1 - count(value) / count(*) AS missing_share
    FROM (SELECT if(demand_date <= '2011-08-11', 'reference', 'current') AS period_name,
                 unnest({_FEATURE_NAMES}) AS feature_name, unnest([{", ".join(_FEATURE_NAMES)}]) AS value
          FROM features WHERE demand_date BETWEEN '2011-01-01' AND '2011-11-07')
    GROUP BY ALL"""

PRODUCT_DEMAND_DRIFT = f"""
    WITH samples AS (
        SELECT stock_code AS label, demand_date <= '2011-08-11' AS is_reference, demand AS value
        FROM demand_history WHERE demand_date BETWEEN '2011-01-01' AND '2011-11-07'),
    {DRIFT_SCORES}
    SELECT label AS stock_code, n AS reference_rows, m AS current_rows, reference_mean, current_mean, drift_score,
           drifted AS drift_detected
    FROM scores WHERE n > 0 AND m > 0"""

PREDICTION_DRIFT = f"""
    WITH samples AS (
        SELECT model_name AS label, window_name = 'Window_1' AS is_reference, predicted_demand AS value
        FROM (SELECT DISTINCT * FROM backtest_predictions)
        WHERE isfinite(predicted_demand) AND window_name IN ('Window_1', 'Window_3')),
    {DRIFT_SCORES},
    tests AS (
        SELECT *, CASE WHEN x IS NULL OR x < 0.1 THEN 1
                       ELSE 2 * list_sum(list_transform(range(1, 200),
                                                        lambda k: (-1) ** (k - 1) * exp(-2 * (k * x) ** 2)))
                  END AS p
        FROM (SELECT *, widest * sqrt(n * m / (n + m)) AS x
              FROM (SELECT DISTINCT model_name AS label FROM backtest_predictions) LEFT JOIN scores USING (label)))
    SELECT label AS model_name, coalesce(n, 0) AS reference_rows, coalesce(m, 0) AS current_rows,
           reference_mean, current_mean,
           if(n = 1, 0, reference_std) AS reference_std, if(m = 1, 0, current_std) AS current_std,
           {_MEAN_SHIFT_PCT} AS mean_shift_pct, coalesce(widest, 0) AS ks_statistic, round(p, 6) AS p_value,
           p < 0.05 AS drift_detected,
           CASE WHEN widest IS NULL THEN 'INSUFFICIENT_DATA'
                WHEN p < 0.05 THEN 'DRIFT_DETECTED' ELSE 'STABLE' END AS status
    FROM tests"""

WEEKLY_MONITORING_RUN = f"""
    WITH findings AS (
        SELECT max(reference_rows) AS reference_rows, max(current_rows) AS current_rows,
               (count(*) FILTER (drift_detected))::INT AS drifted_features, drifted_features >= 6 AS dataset_drift,
               coalesce((SELECT drift_detected FROM ({PREDICTION_DRIFT}) WHERE model_name = 'additive'), false)
                   AS predictions_drifted,
               (SELECT performance_status FROM ({BLEND_PERFORMANCE_REVIEW})) AS performance_status,
               (SELECT mean_weekly_ape_pct FROM ({BLEND_PERFORMANCE_REVIEW})) AS mean_weekly_ape_pct
        FROM ({FEATURE_DRIFT}))
    SELECT * EXCLUDE (verdict), verdict[1] AS governance_status, verdict[2] AS recommendation, verdict[3] AS alert_level
    FROM (SELECT *,
                 CASE WHEN reference_rows = 0 OR current_rows = 0
                          THEN ['CRITICAL_SCHEMA_FAILURE', 'BLOCKED_DATA_QUALITY_ISSUE', 'CRITICAL']
                      WHEN dataset_drift AND performance_status IN ('PERFORMANCE_DEGRADED', 'PERFORMANCE_CRITICAL')
                          THEN ['RETRAINING_RECOMMENDED', 'MANUAL_RETRAINING_ADVISORY', 'WARNING']
                      WHEN dataset_drift THEN ['DRIFT_ALERT_PERFORMANCE_STABLE', 'RETAIN_PRODUCTION_MODEL', 'INFO']
                      ELSE ['MONITORING_HEALTHY', 'RETAIN_PRODUCTION_MODEL', 'NORMAL'] END AS verdict
          FROM findings)"""
