-- Pearson correlation of every ordered pair of eight variables per station; NULL for a constant variable.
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
)
    SELECT station_id, 'pm25_mean' AS var_x, 'pm25_mean' AS var_y, CASE WHEN count(pm25_mean) >= 2 AND var_pop(pm25_mean) > 0 THEN 1.0 END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm25_mean' AS var_x, 'no2_mean' AS var_y, CASE WHEN var_pop(pm25_mean) > 0 AND var_pop(no2_mean) > 0 THEN corr(no2_mean, pm25_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm25_mean' AS var_x, 'so2_mean' AS var_y, CASE WHEN var_pop(pm25_mean) > 0 AND var_pop(so2_mean) > 0 THEN corr(so2_mean, pm25_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm25_mean' AS var_x, 'co_mean' AS var_y, CASE WHEN var_pop(pm25_mean) > 0 AND var_pop(co_mean) > 0 THEN corr(co_mean, pm25_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm25_mean' AS var_x, 'pm10_mean' AS var_y, CASE WHEN var_pop(pm25_mean) > 0 AND var_pop(pm10_mean) > 0 THEN corr(pm10_mean, pm25_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm25_mean' AS var_x, 'temp_avg' AS var_y, CASE WHEN var_pop(pm25_mean) > 0 AND var_pop(temp_avg) > 0 THEN corr(temp_avg, pm25_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm25_mean' AS var_x, 'wind_speed' AS var_y, CASE WHEN var_pop(pm25_mean) > 0 AND var_pop(wind_speed) > 0 THEN corr(wind_speed, pm25_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm25_mean' AS var_x, 'pressure' AS var_y, CASE WHEN var_pop(pm25_mean) > 0 AND var_pop(pressure) > 0 THEN corr(pressure, pm25_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'no2_mean' AS var_x, 'pm25_mean' AS var_y, CASE WHEN var_pop(no2_mean) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, no2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'no2_mean' AS var_x, 'no2_mean' AS var_y, CASE WHEN count(no2_mean) >= 2 AND var_pop(no2_mean) > 0 THEN 1.0 END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'no2_mean' AS var_x, 'so2_mean' AS var_y, CASE WHEN var_pop(no2_mean) > 0 AND var_pop(so2_mean) > 0 THEN corr(so2_mean, no2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'no2_mean' AS var_x, 'co_mean' AS var_y, CASE WHEN var_pop(no2_mean) > 0 AND var_pop(co_mean) > 0 THEN corr(co_mean, no2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'no2_mean' AS var_x, 'pm10_mean' AS var_y, CASE WHEN var_pop(no2_mean) > 0 AND var_pop(pm10_mean) > 0 THEN corr(pm10_mean, no2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'no2_mean' AS var_x, 'temp_avg' AS var_y, CASE WHEN var_pop(no2_mean) > 0 AND var_pop(temp_avg) > 0 THEN corr(temp_avg, no2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'no2_mean' AS var_x, 'wind_speed' AS var_y, CASE WHEN var_pop(no2_mean) > 0 AND var_pop(wind_speed) > 0 THEN corr(wind_speed, no2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'no2_mean' AS var_x, 'pressure' AS var_y, CASE WHEN var_pop(no2_mean) > 0 AND var_pop(pressure) > 0 THEN corr(pressure, no2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'so2_mean' AS var_x, 'pm25_mean' AS var_y, CASE WHEN var_pop(so2_mean) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, so2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'so2_mean' AS var_x, 'no2_mean' AS var_y, CASE WHEN var_pop(so2_mean) > 0 AND var_pop(no2_mean) > 0 THEN corr(no2_mean, so2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'so2_mean' AS var_x, 'so2_mean' AS var_y, CASE WHEN count(so2_mean) >= 2 AND var_pop(so2_mean) > 0 THEN 1.0 END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'so2_mean' AS var_x, 'co_mean' AS var_y, CASE WHEN var_pop(so2_mean) > 0 AND var_pop(co_mean) > 0 THEN corr(co_mean, so2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'so2_mean' AS var_x, 'pm10_mean' AS var_y, CASE WHEN var_pop(so2_mean) > 0 AND var_pop(pm10_mean) > 0 THEN corr(pm10_mean, so2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'so2_mean' AS var_x, 'temp_avg' AS var_y, CASE WHEN var_pop(so2_mean) > 0 AND var_pop(temp_avg) > 0 THEN corr(temp_avg, so2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'so2_mean' AS var_x, 'wind_speed' AS var_y, CASE WHEN var_pop(so2_mean) > 0 AND var_pop(wind_speed) > 0 THEN corr(wind_speed, so2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'so2_mean' AS var_x, 'pressure' AS var_y, CASE WHEN var_pop(so2_mean) > 0 AND var_pop(pressure) > 0 THEN corr(pressure, so2_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'co_mean' AS var_x, 'pm25_mean' AS var_y, CASE WHEN var_pop(co_mean) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, co_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'co_mean' AS var_x, 'no2_mean' AS var_y, CASE WHEN var_pop(co_mean) > 0 AND var_pop(no2_mean) > 0 THEN corr(no2_mean, co_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'co_mean' AS var_x, 'so2_mean' AS var_y, CASE WHEN var_pop(co_mean) > 0 AND var_pop(so2_mean) > 0 THEN corr(so2_mean, co_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'co_mean' AS var_x, 'co_mean' AS var_y, CASE WHEN count(co_mean) >= 2 AND var_pop(co_mean) > 0 THEN 1.0 END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'co_mean' AS var_x, 'pm10_mean' AS var_y, CASE WHEN var_pop(co_mean) > 0 AND var_pop(pm10_mean) > 0 THEN corr(pm10_mean, co_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'co_mean' AS var_x, 'temp_avg' AS var_y, CASE WHEN var_pop(co_mean) > 0 AND var_pop(temp_avg) > 0 THEN corr(temp_avg, co_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'co_mean' AS var_x, 'wind_speed' AS var_y, CASE WHEN var_pop(co_mean) > 0 AND var_pop(wind_speed) > 0 THEN corr(wind_speed, co_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'co_mean' AS var_x, 'pressure' AS var_y, CASE WHEN var_pop(co_mean) > 0 AND var_pop(pressure) > 0 THEN corr(pressure, co_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm10_mean' AS var_x, 'pm25_mean' AS var_y, CASE WHEN var_pop(pm10_mean) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, pm10_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm10_mean' AS var_x, 'no2_mean' AS var_y, CASE WHEN var_pop(pm10_mean) > 0 AND var_pop(no2_mean) > 0 THEN corr(no2_mean, pm10_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm10_mean' AS var_x, 'so2_mean' AS var_y, CASE WHEN var_pop(pm10_mean) > 0 AND var_pop(so2_mean) > 0 THEN corr(so2_mean, pm10_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm10_mean' AS var_x, 'co_mean' AS var_y, CASE WHEN var_pop(pm10_mean) > 0 AND var_pop(co_mean) > 0 THEN corr(co_mean, pm10_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm10_mean' AS var_x, 'pm10_mean' AS var_y, CASE WHEN count(pm10_mean) >= 2 AND var_pop(pm10_mean) > 0 THEN 1.0 END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm10_mean' AS var_x, 'temp_avg' AS var_y, CASE WHEN var_pop(pm10_mean) > 0 AND var_pop(temp_avg) > 0 THEN corr(temp_avg, pm10_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm10_mean' AS var_x, 'wind_speed' AS var_y, CASE WHEN var_pop(pm10_mean) > 0 AND var_pop(wind_speed) > 0 THEN corr(wind_speed, pm10_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pm10_mean' AS var_x, 'pressure' AS var_y, CASE WHEN var_pop(pm10_mean) > 0 AND var_pop(pressure) > 0 THEN corr(pressure, pm10_mean) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'temp_avg' AS var_x, 'pm25_mean' AS var_y, CASE WHEN var_pop(temp_avg) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, temp_avg) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'temp_avg' AS var_x, 'no2_mean' AS var_y, CASE WHEN var_pop(temp_avg) > 0 AND var_pop(no2_mean) > 0 THEN corr(no2_mean, temp_avg) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'temp_avg' AS var_x, 'so2_mean' AS var_y, CASE WHEN var_pop(temp_avg) > 0 AND var_pop(so2_mean) > 0 THEN corr(so2_mean, temp_avg) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'temp_avg' AS var_x, 'co_mean' AS var_y, CASE WHEN var_pop(temp_avg) > 0 AND var_pop(co_mean) > 0 THEN corr(co_mean, temp_avg) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'temp_avg' AS var_x, 'pm10_mean' AS var_y, CASE WHEN var_pop(temp_avg) > 0 AND var_pop(pm10_mean) > 0 THEN corr(pm10_mean, temp_avg) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'temp_avg' AS var_x, 'temp_avg' AS var_y, CASE WHEN count(temp_avg) >= 2 AND var_pop(temp_avg) > 0 THEN 1.0 END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'temp_avg' AS var_x, 'wind_speed' AS var_y, CASE WHEN var_pop(temp_avg) > 0 AND var_pop(wind_speed) > 0 THEN corr(wind_speed, temp_avg) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'temp_avg' AS var_x, 'pressure' AS var_y, CASE WHEN var_pop(temp_avg) > 0 AND var_pop(pressure) > 0 THEN corr(pressure, temp_avg) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'wind_speed' AS var_x, 'pm25_mean' AS var_y, CASE WHEN var_pop(wind_speed) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, wind_speed) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'wind_speed' AS var_x, 'no2_mean' AS var_y, CASE WHEN var_pop(wind_speed) > 0 AND var_pop(no2_mean) > 0 THEN corr(no2_mean, wind_speed) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'wind_speed' AS var_x, 'so2_mean' AS var_y, CASE WHEN var_pop(wind_speed) > 0 AND var_pop(so2_mean) > 0 THEN corr(so2_mean, wind_speed) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'wind_speed' AS var_x, 'co_mean' AS var_y, CASE WHEN var_pop(wind_speed) > 0 AND var_pop(co_mean) > 0 THEN corr(co_mean, wind_speed) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'wind_speed' AS var_x, 'pm10_mean' AS var_y, CASE WHEN var_pop(wind_speed) > 0 AND var_pop(pm10_mean) > 0 THEN corr(pm10_mean, wind_speed) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'wind_speed' AS var_x, 'temp_avg' AS var_y, CASE WHEN var_pop(wind_speed) > 0 AND var_pop(temp_avg) > 0 THEN corr(temp_avg, wind_speed) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'wind_speed' AS var_x, 'wind_speed' AS var_y, CASE WHEN count(wind_speed) >= 2 AND var_pop(wind_speed) > 0 THEN 1.0 END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'wind_speed' AS var_x, 'pressure' AS var_y, CASE WHEN var_pop(wind_speed) > 0 AND var_pop(pressure) > 0 THEN corr(pressure, wind_speed) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pressure' AS var_x, 'pm25_mean' AS var_y, CASE WHEN var_pop(pressure) > 0 AND var_pop(pm25_mean) > 0 THEN corr(pm25_mean, pressure) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pressure' AS var_x, 'no2_mean' AS var_y, CASE WHEN var_pop(pressure) > 0 AND var_pop(no2_mean) > 0 THEN corr(no2_mean, pressure) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pressure' AS var_x, 'so2_mean' AS var_y, CASE WHEN var_pop(pressure) > 0 AND var_pop(so2_mean) > 0 THEN corr(so2_mean, pressure) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pressure' AS var_x, 'co_mean' AS var_y, CASE WHEN var_pop(pressure) > 0 AND var_pop(co_mean) > 0 THEN corr(co_mean, pressure) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pressure' AS var_x, 'pm10_mean' AS var_y, CASE WHEN var_pop(pressure) > 0 AND var_pop(pm10_mean) > 0 THEN corr(pm10_mean, pressure) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pressure' AS var_x, 'temp_avg' AS var_y, CASE WHEN var_pop(pressure) > 0 AND var_pop(temp_avg) > 0 THEN corr(temp_avg, pressure) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pressure' AS var_x, 'wind_speed' AS var_y, CASE WHEN var_pop(pressure) > 0 AND var_pop(wind_speed) > 0 THEN corr(wind_speed, pressure) END AS r FROM kept GROUP BY station_id
    UNION ALL
    SELECT station_id, 'pressure' AS var_x, 'pressure' AS var_y, CASE WHEN count(pressure) >= 2 AND var_pop(pressure) > 0 THEN 1.0 END AS r FROM kept GROUP BY station_id
