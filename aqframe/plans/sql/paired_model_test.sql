-- Every two models on their common station-days: mean daily difference in squared error and its two-sided normal test.
-- The normal tail uses the Abramowitz-Stegun 7.1.26 form of erfc (error below 1.5e-7).
WITH rows AS (
  SELECT DISTINCT station_id, lower(trim(model)) AS model, date, actual, predicted FROM predictions
  WHERE isfinite(actual) AND isfinite(predicted)
), single AS (
  SELECT station_id, date, model, any_value((predicted - actual) ** 2) AS e2 FROM rows GROUP BY ALL HAVING count(*) = 1
), daily AS (
  SELECT a.model AS model_a, b.model AS model_b, date, count(*) AS n, sum(a.e2) AS sa, sum(b.e2) AS sb, avg(a.e2 - b.e2) AS d
  FROM single a JOIN single b USING (station_id, date) WHERE a.model < b.model GROUP BY ALL
), pairs AS (
  SELECT model_a, model_b, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_dates, sqrt(sum(sa) / sum(n)) AS rmse_a, sqrt(sum(sb) / sum(n)) AS rmse_b,
         avg(d) AS diff, CASE WHEN min(d) < max(d) THEN avg(d) * sqrt(count(*)) / stddev_samp(d) END AS z
  FROM daily GROUP BY ALL
), t AS (
  SELECT *, 1.0 / (1.0 + 0.3275911 * abs(z) / sqrt(2.0)) AS tt FROM pairs
), p AS (
  SELECT *, (((((1.061405429 * tt - 1.453152027) * tt + 1.421413741) * tt - 0.284496736) * tt + 0.254829592) * tt)
            * exp(-(z * z / 2.0)) AS p_value
  FROM t
)
SELECT model_a, model_b, n, n_dates, rmse_a, rmse_b, diff, z, p_value,
       CASE WHEN p_value < 0.05 THEN CASE WHEN diff < 0 THEN model_a ELSE model_b END END AS better
FROM p
