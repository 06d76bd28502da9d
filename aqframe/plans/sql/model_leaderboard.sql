-- Models ranked by pooled RMSE with skill against ARIMA (rounded half to even), label, best and baseline flags.
WITH d AS (SELECT DISTINCT * FROM predictions),
p AS (SELECT lower(trim(model)) AS model, actual, predicted FROM d WHERE predicted IS NOT NULL),
g AS (
  SELECT model, count(*) AS n, avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse
  FROM p GROUP BY 1
), b AS (SELECT max(CASE WHEN model = 'arima' THEN rmse END) AS base FROM g),
s AS (
  SELECT g.*, CAST(round_even((1 - rmse / base) * 100, 0) AS INTEGER) AS skill_pct,
         CAST(row_number() OVER (ORDER BY rmse, model) AS INTEGER) AS rank
  FROM g, b
)
SELECT model, n, mae, rmse, skill_pct,
       CASE WHEN skill_pct > 0 THEN '−' || CAST(abs(skill_pct) AS VARCHAR) || '%' WHEN skill_pct = 0 THEN 'baseline'
            WHEN skill_pct < 0 THEN '+' || CAST(abs(skill_pct) AS VARCHAR) || '% (worse)' END AS label,
       rank, rank = 1 AS is_best, model = 'arima' AS is_baseline
FROM s
