"""DuckDB SQL for the results of :mod:`tillcast.plans.blends`."""

from tillcast.plans.inputs_sql import (
    MAE,
    RMSE,
    VALIDATION_PREDICTIONS,
    join_model_predictions,
    select_valid_predictions,
)

_BLEND = "greatest(0, w * a + (1 - w) * s)"

INVERSE_ERROR_WEIGHTS = f"""
    SELECT *, (1 / greatest(val_mae, 1e-8)) / sum(1 / greatest(val_mae, 1e-8)) OVER () AS weight
    FROM (SELECT model_name, count(*) AS products, avg(mae) AS val_mae
          FROM (SELECT model_name, stock_code, {MAE} AS mae FROM {select_valid_predictions(VALIDATION_PREDICTIONS)} GROUP BY ALL)
          WHERE model_name IN ('additive', 'boosted', 'baseline') GROUP BY ALL)"""

WEIGHTED_ENSEMBLE_FORECAST = f"""
    SELECT stock_code, forecast_date, count(*)::INT AS models_used,
           max(p) FILTER (model_name = 'additive') AS additive_prediction,
           max(p) FILTER (model_name = 'boosted') AS boosted_prediction,
           max(p) FILTER (model_name = 'baseline') AS baseline_prediction,
           greatest(0, sum(weight * p) / sum(weight)) AS predicted_demand
    FROM (SELECT DISTINCT *, predicted_demand AS p FROM holdout_predictions WHERE isfinite(predicted_demand))
    JOIN ({INVERSE_ERROR_WEIGHTS}) USING (model_name) GROUP BY ALL"""

TWO_MODEL_BLEND = """
    SELECT DISTINCT stock_code, forecast_date,
           greatest(0, (a.predicted_demand + s.predicted_demand) / 2) AS predicted_demand,
           CASE WHEN isfinite(a.lower_bound) THEN greatest(0, a.lower_bound) END AS lower_bound,
           CASE WHEN isfinite(a.upper_bound) THEN greatest(0, a.upper_bound) END AS upper_bound
    FROM holdout_predictions a JOIN holdout_predictions s USING (stock_code, forecast_date)
    WHERE a.model_name = 'additive' AND s.model_name = 'sequence'
      AND isfinite(a.predicted_demand) AND isfinite(s.predicted_demand)"""

BLEND_WEIGHT_SEARCH = f"""
    WITH scores AS (
        SELECT stock_code, w, count(*) AS scored_days, avg(abs(y - {_BLEND})) AS score
        FROM (SELECT *, unnest(range(21)) / 20 AS w FROM {join_model_predictions(VALIDATION_PREDICTIONS, "additive", "sequence")})
        GROUP BY ALL)
    SELECT stock_code, scored_days, w AS additive_weight, score AS best_mae,
           max(score) FILTER (w = 0.5) OVER (PARTITION BY stock_code) AS equal_blend_mae
    FROM scores QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY round(score, 4), w) = 1"""

TUNED_BLEND_COMPARISON = f"""
    WITH days AS (
        SELECT 'validation' AS period_name, * FROM {join_model_predictions(VALIDATION_PREDICTIONS, "additive", "sequence")}
        UNION ALL SELECT 'holdout', * FROM {join_model_predictions("holdout_predictions", "additive", "sequence")}),
    variants AS (
        SELECT days.*, 'default' AS variant, 0.5::DOUBLE AS w FROM days
        UNION ALL
        SELECT days.*, 'tuned', coalesce(additive_weight, 0.5)
        FROM days LEFT JOIN ({BLEND_WEIGHT_SEARCH}) USING (stock_code)),
    scores AS (
        SELECT period_name, variant, stock_code, w, {MAE} AS mae, {RMSE} AS rmse
        FROM (SELECT *, {_BLEND} AS p FROM variants) GROUP BY ALL)
    SELECT period_name, variant, count(*) AS products, avg(w) AS mean_weight, avg(mae) AS mae, avg(rmse) AS rmse
    FROM scores GROUP BY ALL"""
