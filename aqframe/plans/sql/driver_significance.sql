-- Correlation of PM2.5 with each driver per station with a two-sided Fisher z test at 5 %.
-- The normal tail uses the Abramowitz-Stegun 7.1.26 form of erfc (error below 1.5e-7).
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
), c AS (
    SELECT station_id, 'no2_mean' AS driver, count(*) AS n, CASE WHEN var_pop(no2_mean) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, no2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'so2_mean' AS driver, count(*) AS n, CASE WHEN var_pop(so2_mean) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, so2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'co_mean' AS driver, count(*) AS n, CASE WHEN var_pop(co_mean) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, co_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm10_mean' AS driver, count(*) AS n, CASE WHEN var_pop(pm10_mean) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, pm10_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'o3_mean' AS driver, count(*) AS n, CASE WHEN var_pop(o3_mean) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, o3_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'temp_avg' AS driver, count(*) AS n, CASE WHEN var_pop(temp_avg) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, temp_avg) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'wind_speed' AS driver, count(*) AS n, CASE WHEN var_pop(wind_speed) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, wind_speed) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pressure' AS driver, count(*) AS n, CASE WHEN var_pop(pressure) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, pressure) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'precipitation' AS driver, count(*) AS n, CASE WHEN var_pop(precipitation) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, precipitation) END AS r FROM kept GROUP BY station_id
), z AS (
  SELECT *, CASE WHEN r IS NOT NULL AND abs(r) < 1 AND n >= 4 THEN atanh(r) * sqrt(n - 3) END AS fisher_z FROM c
), t AS (
  SELECT *, 1.0 / (1.0 + 0.3275911 * abs(fisher_z) / sqrt(2.0)) AS tt FROM z
)
SELECT station_id, driver, n, r, fisher_z,
       (((((1.061405429 * tt - 1.453152027) * tt + 1.421413741) * tt - 0.284496736) * tt + 0.254829592) * tt)
         * exp(-(fisher_z * fisher_z / 2.0)) AS p_value,
       (((((1.061405429 * tt - 1.453152027) * tt + 1.421413741) * tt - 0.284496736) * tt + 0.254829592) * tt)
         * exp(-(fisher_z * fisher_z / 2.0)) < 0.05 AS significant
FROM t
