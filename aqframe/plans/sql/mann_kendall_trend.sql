-- Mann-Kendall test on each station's annual mean PM2.5 (three or more years), tie-corrected, with a 5 % verdict.
-- The normal tail uses the Abramowitz-Stegun 7.1.26 form of erfc.
WITH cur AS (
  SELECT * FROM daily_obs
  QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC) = 1
), kept AS (
  SELECT * FROM cur
  WHERE pm25_mean IS NOT NULL AND NOT isnan(pm25_mean) AND pm10_mean IS NOT NULL AND NOT isnan(pm10_mean)
    AND no2_mean IS NOT NULL AND NOT isnan(no2_mean) AND so2_mean IS NOT NULL AND NOT isnan(so2_mean)
    AND co_mean IS NOT NULL AND NOT isnan(co_mean) AND o3_mean IS NOT NULL AND NOT isnan(o3_mean)
    AND temp_avg IS NOT NULL AND NOT isnan(temp_avg) AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
    AND pressure IS NOT NULL AND NOT isnan(pressure) AND precipitation IS NOT NULL AND NOT isnan(precipitation)
    AND sensor_count IS NOT NULL
), a AS (
  SELECT station_id, year(date) AS year, avg(pm25_mean) AS m FROM kept GROUP BY 1, 2
), n AS (
  SELECT station_id, count(*) AS n_years FROM a GROUP BY 1 HAVING count(*) >= 3
), s AS (
  SELECT x.station_id, CAST(sum(sign(y.m - x.m)) AS BIGINT) AS s
  FROM a x JOIN a y ON x.station_id = y.station_id AND x.year < y.year GROUP BY 1
), t AS (
  SELECT station_id, sum(c * (c - 1) * (2 * c + 5)) AS ties FROM (SELECT station_id, m, count(*) AS c FROM a GROUP BY 1, 2) GROUP BY 1
), v AS (
  SELECT n.station_id, n.n_years, coalesce(s.s, 0) AS s,
         (n.n_years * (n.n_years - 1) * (2 * n.n_years + 5) - t.ties) / 18.0 AS var_s
  FROM n LEFT JOIN s USING (station_id) JOIN t USING (station_id)
), z AS (
  SELECT *, CASE WHEN s > 0 AND var_s > 0 THEN (s - 1) / sqrt(var_s) WHEN s < 0 AND var_s > 0 THEN (s + 1) / sqrt(var_s) ELSE 0.0 END AS z FROM v
), p AS (
  SELECT *, 1.0 / (1.0 + 0.3275911 * abs(z) / sqrt(2.0)) AS tt FROM z
), q AS (
  SELECT station_id, n_years, s, var_s, z,
         (((((1.061405429 * tt - 1.453152027) * tt + 1.421413741) * tt - 0.284496736) * tt + 0.254829592) * tt) * exp(-(z * z / 2.0)) AS p_value
  FROM p
)
SELECT *, CASE WHEN p_value < 0.05 AND s > 0 THEN 'Increasing' WHEN p_value < 0.05 AND s < 0 THEN 'Decreasing' ELSE 'Inconclusive' END AS verdict
FROM q
