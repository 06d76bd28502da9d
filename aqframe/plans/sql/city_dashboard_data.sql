-- Mean of each measure per registry city and day over the stations' current complete rows, and the sum of their sensors.
WITH cur AS (
  SELECT * FROM daily_obs
  QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC) = 1
), kept AS (
  SELECT * EXCLUDE (city_code) FROM cur
  WHERE pm25_mean IS NOT NULL AND NOT isnan(pm25_mean) AND pm10_mean IS NOT NULL AND NOT isnan(pm10_mean)
    AND no2_mean IS NOT NULL AND NOT isnan(no2_mean) AND so2_mean IS NOT NULL AND NOT isnan(so2_mean)
    AND co_mean IS NOT NULL AND NOT isnan(co_mean) AND o3_mean IS NOT NULL AND NOT isnan(o3_mean)
    AND temp_avg IS NOT NULL AND NOT isnan(temp_avg) AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
    AND pressure IS NOT NULL AND NOT isnan(pressure) AND precipitation IS NOT NULL AND NOT isnan(precipitation)
    AND sensor_count IS NOT NULL
)
SELECT city_code, date, avg(pm25_mean) AS pm25_mean, avg(pm10_mean) AS pm10_mean, avg(no2_mean) AS no2_mean, avg(so2_mean) AS so2_mean,
       avg(co_mean) AS co_mean, avg(o3_mean) AS o3_mean, avg(temp_avg) AS temp_avg, avg(wind_speed) AS wind_speed,
       avg(pressure) AS pressure, avg(precipitation) AS precipitation, CAST(sum(sensor_count) AS BIGINT) AS sensor_count
FROM kept JOIN stations USING (station_id) GROUP BY city_code, date
