-- MAE and RMSE per station and normalised model name over distinct forecast rows; null predictions count as missing.
WITH d AS (SELECT DISTINCT * FROM predictions),
p AS (SELECT station_id, lower(trim(model)) AS model, actual, predicted FROM d)
SELECT station_id, model, count(predicted) AS n, count(*) - count(predicted) AS missing,
       avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse
FROM p GROUP BY 1, 2
