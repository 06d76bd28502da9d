-- Partial correlation of PM2.5 and NO2 per station given temperature, wind and pressure, by the recursive formula.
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
  SELECT station_id, count(*) AS n,
         CASE WHEN var_pop(pm25_mean) > 0 AND var_pop(no2_mean) > 0 THEN corr(pm25_mean, no2_mean) END AS r_PN,
         CASE WHEN var_pop(pm25_mean) > 0 AND var_pop(temp_avg) > 0 THEN corr(pm25_mean, temp_avg) END AS r_PT,
         CASE WHEN var_pop(pm25_mean) > 0 AND var_pop(wind_speed) > 0 THEN corr(pm25_mean, wind_speed) END AS r_PW,
         CASE WHEN var_pop(pm25_mean) > 0 AND var_pop(pressure) > 0 THEN corr(pm25_mean, pressure) END AS r_PR,
         CASE WHEN var_pop(no2_mean) > 0 AND var_pop(temp_avg) > 0 THEN corr(no2_mean, temp_avg) END AS r_NT,
         CASE WHEN var_pop(no2_mean) > 0 AND var_pop(wind_speed) > 0 THEN corr(no2_mean, wind_speed) END AS r_NW,
         CASE WHEN var_pop(no2_mean) > 0 AND var_pop(pressure) > 0 THEN corr(no2_mean, pressure) END AS r_NR,
         CASE WHEN var_pop(temp_avg) > 0 AND var_pop(wind_speed) > 0 THEN corr(temp_avg, wind_speed) END AS r_TW,
         CASE WHEN var_pop(temp_avg) > 0 AND var_pop(pressure) > 0 THEN corr(temp_avg, pressure) END AS r_TR,
         CASE WHEN var_pop(wind_speed) > 0 AND var_pop(pressure) > 0 THEN corr(wind_speed, pressure) END AS r_WR
  FROM kept GROUP BY station_id
), l1 AS (
  SELECT *, CASE WHEN (1 - r_PT * r_PT) * (1 - r_NT * r_NT) > 1e-12 THEN (r_PN - r_PT * r_NT) / sqrt((1 - r_PT * r_PT) * (1 - r_NT * r_NT)) END AS p_PN_T,
         CASE WHEN (1 - r_PT * r_PT) * (1 - r_TW * r_TW) > 1e-12 THEN (r_PW - r_PT * r_TW) / sqrt((1 - r_PT * r_PT) * (1 - r_TW * r_TW)) END AS p_PW_T,
         CASE WHEN (1 - r_NT * r_NT) * (1 - r_TW * r_TW) > 1e-12 THEN (r_NW - r_NT * r_TW) / sqrt((1 - r_NT * r_NT) * (1 - r_TW * r_TW)) END AS p_NW_T,
         CASE WHEN (1 - r_PT * r_PT) * (1 - r_TR * r_TR) > 1e-12 THEN (r_PR - r_PT * r_TR) / sqrt((1 - r_PT * r_PT) * (1 - r_TR * r_TR)) END AS p_PR_T,
         CASE WHEN (1 - r_TR * r_TR) * (1 - r_TW * r_TW) > 1e-12 THEN (r_WR - r_TR * r_TW) / sqrt((1 - r_TR * r_TR) * (1 - r_TW * r_TW)) END AS p_WR_T,
         CASE WHEN (1 - r_NT * r_NT) * (1 - r_TR * r_TR) > 1e-12 THEN (r_NR - r_NT * r_TR) / sqrt((1 - r_NT * r_NT) * (1 - r_TR * r_TR)) END AS p_NR_T
  FROM c
), l2 AS (
  SELECT *, CASE WHEN (1 - p_PW_T * p_PW_T) * (1 - p_NW_T * p_NW_T) > 1e-12 THEN (p_PN_T - p_PW_T * p_NW_T) / sqrt((1 - p_PW_T * p_PW_T) * (1 - p_NW_T * p_NW_T)) END AS p_PN_TW,
         CASE WHEN (1 - p_PW_T * p_PW_T) * (1 - p_WR_T * p_WR_T) > 1e-12 THEN (p_PR_T - p_PW_T * p_WR_T) / sqrt((1 - p_PW_T * p_PW_T) * (1 - p_WR_T * p_WR_T)) END AS p_PR_TW,
         CASE WHEN (1 - p_NW_T * p_NW_T) * (1 - p_WR_T * p_WR_T) > 1e-12 THEN (p_NR_T - p_NW_T * p_WR_T) / sqrt((1 - p_NW_T * p_NW_T) * (1 - p_WR_T * p_WR_T)) END AS p_NR_TW
  FROM l1
), l3 AS (
  SELECT *, CASE WHEN (1 - p_PR_TW * p_PR_TW) * (1 - p_NR_TW * p_NR_TW) > 1e-12 THEN (p_PN_TW - p_PR_TW * p_NR_TW) / sqrt((1 - p_PR_TW * p_PR_TW) * (1 - p_NR_TW * p_NR_TW)) END AS p_PN_TWR
  FROM l2
)
SELECT station_id, n, CASE WHEN n >= 6 THEN p_PN_TWR END AS partial_r FROM l3
