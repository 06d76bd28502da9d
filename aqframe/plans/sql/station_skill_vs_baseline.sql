-- Per station and model with scored rows: RMSE, the station's ARIMA RMSE, rounded skill and its label.
WITH d AS (SELECT DISTINCT * FROM predictions),
p AS (SELECT station_id, lower(trim(model)) AS model, actual, predicted FROM d),
e AS (
  SELECT station_id, model, count(predicted) AS n, sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse
  FROM p GROUP BY 1, 2
), s AS (
  SELECT station_id, model, rmse, max(CASE WHEN model = 'arima' THEN rmse END) OVER (PARTITION BY station_id) AS baseline_rmse
  FROM e WHERE n > 0
), k AS (
  SELECT *, CASE WHEN baseline_rmse IS NOT NULL AND baseline_rmse <> 0 THEN CAST(round_even((1 - rmse / baseline_rmse) * 100, 0) AS INTEGER) END AS skill_pct FROM s
)
SELECT station_id, model, rmse, baseline_rmse, skill_pct,
       CASE WHEN skill_pct > 0 THEN '−' || CAST(abs(skill_pct) AS VARCHAR) || '%' WHEN skill_pct = 0 THEN 'baseline'
            WHEN skill_pct < 0 THEN '+' || CAST(abs(skill_pct) AS VARCHAR) || '% (worse)' END AS label
FROM k
