"""DuckDB SQL for the results of :mod:`tillcast.plans.evaluation`."""

from tillcast.plans.inputs_sql import (
    CUTOFF,
    ERROR_METRICS,
    MAE,
    MAPE,
    MEAN_ERROR_METRICS,
    RMSE,
    SMAPE,
    VALIDATION_PREDICTIONS,
    WMAPE,
    join_model_predictions,
    select_valid_predictions,
)

_BIAS = "CASE WHEN sum(y) > 0 THEN 100 * (sum(p) - sum(y)) / sum(y) END"
_STATUS = f"""
    CASE WHEN {_BIAS} IS NULL THEN 'INSUFFICIENT_DATA' WHEN abs({_BIAS}) > 20 THEN 'PERFORMANCE_CRITICAL'
         WHEN abs({_BIAS}) > 10 THEN 'PERFORMANCE_DEGRADED' ELSE 'PERFORMANCE_HEALTHY' END"""

FORECAST_ERROR_METRICS = f"""
    SELECT model_name, stock_code, count(*) AS scored_days, {MAE} AS mae, {RMSE} AS rmse, {MAPE} AS mape,
           100 * avg(abs(y - p) / (abs(y) + 1e-5)) AS mape_epsilon, {SMAPE} AS smape, {WMAPE} AS wmape
    FROM {select_valid_predictions("holdout_predictions")} GROUP BY ALL"""

MODEL_LEADERBOARD = f"""
    WITH scores AS (SELECT model_name, stock_code, {ERROR_METRICS} FROM {select_valid_predictions("holdout_predictions")} GROUP BY ALL),
    board AS (SELECT model_name, {MEAN_ERROR_METRICS} FROM scores GROUP BY ALL)
    SELECT model_name,
           (SELECT 1 + count(*) FROM board other WHERE round(other.mae, 6) < round(board.mae, 6))::INT AS place,
           products, mae, rmse, mape, smape, round(rmse, 6) = (SELECT min(round(rmse, 6)) FROM board) AS best_rmse,
           100 * (1 - mae / (SELECT nullif(mae, 0) FROM board WHERE model_name = 'baseline')) AS gain_pct
    FROM board"""

PROMOTION_DECISION = f"""
    WITH days AS (
        FROM {join_model_predictions("holdout_predictions", "production", "candidate")}
        QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY forecast_date) <= 30),
    scores AS (
        SELECT avg(abs(y - a)) AS old_mae, sqrt(avg((y - a) ** 2)) AS old_rmse,
               avg(abs(y - s)) AS new_mae, sqrt(avg((y - s) ** 2)) AS new_rmse
        FROM days
        WHERE stock_code IN (
            SELECT stock_code FROM demand_history WHERE demand_date <= {CUTOFF} GROUP BY ALL HAVING count(*) >= 60)
        GROUP BY stock_code HAVING count(*) = 30)
    SELECT count(*) AS products, avg(old_mae) AS production_mae, avg(old_rmse) AS production_rmse,
           avg(new_mae) AS candidate_mae, avg(new_rmse) AS candidate_rmse,
           100 * (production_mae - candidate_mae) / (production_mae + 1e-8) AS improvement_pct,
           if(improvement_pct > 2, 'PROMOTED_NEW_MODEL', 'REJECTED_RETAIN_PRODUCTION') AS decision,
           if(improvement_pct > 2, 'candidate', 'production') AS active_model
    FROM scores"""

MODEL_PERFORMANCE_STATUS = f"""
    SELECT window_name, model_name, count(*) AS sample_count, sum(y) AS actual_total, sum(p) AS predicted_total,
           {_BIAS} AS bias_pct, abs({_BIAS}) AS volume_error_pct, {MAE} AS mae, {RMSE} AS rmse, {MAPE} AS mape,
           (sum(p) - sum(y)) / ({MAE} + 1e-8) AS tracking_signal, {_STATUS} AS performance_status
    FROM {select_valid_predictions("backtest_predictions")} GROUP BY window_name, model_name"""

BLEND_PERFORMANCE_REVIEW = f"""
    WITH blended AS (SELECT *, (a + s) / 2 AS p FROM {join_model_predictions(VALIDATION_PREDICTIONS, "additive", "sequence")}),
    early AS (
        SELECT *, (forecast_date - min(forecast_date) OVER ()) // 7 + 1 AS week_no
        FROM blended WHERE forecast_date <= '2011-11-07'),
    weeks AS (SELECT abs({_BIAS}) AS ape FROM early WHERE week_no <= 4 GROUP BY week_no)
    SELECT count(*) AS sample_count, {MAE} AS mae, {_BIAS} AS bias_pct, abs({_BIAS}) AS volume_error_pct,
           (SELECT abs({_BIAS}) FROM early) AS strict_volume_error_pct,
           (SELECT coalesce(avg(ape), 0) FROM weeks) AS mean_weekly_ape_pct, {_STATUS} AS performance_status
    FROM blended"""

WEEKLY_PORTFOLIO_ERROR = f"""
    WITH weeks AS (
        SELECT window_name, week_no, first_date + 7 * (week_no - 1) AS start_date, start_date + 6 AS end_date
        FROM (SELECT window_name, min(forecast_date) AS first_date, unnest([1, 2, 3, 4]) AS week_no
              FROM backtest_predictions GROUP BY window_name))
    SELECT *, coalesce(avg(ape_pct) OVER (PARTITION BY window_name, model_name), 0) AS mean_weekly_ape_pct
    FROM (SELECT window_name, model_name, week_no, start_date, end_date,
                 sum(y) AS actual_total, sum(p) AS predicted_total, abs({_BIAS}) AS ape_pct
          FROM {select_valid_predictions("backtest_predictions")} JOIN weeks USING (window_name)
          WHERE forecast_date BETWEEN start_date AND end_date GROUP BY ALL)"""
