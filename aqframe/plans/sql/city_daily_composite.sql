-- Per registry city and day: reporting stations, mean and maximum PM2.5, and the band of the mean.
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
), g AS (
  SELECT s.city_code, k.date, count(*) AS n_stations, avg(k.pm25_mean) AS mean_pm25, max(k.pm25_mean) AS max_pm25
  FROM kept k JOIN stations s USING (station_id) GROUP BY 1, 2
)
SELECT *, CASE WHEN mean_pm25 <= 5 THEN 'Good' WHEN mean_pm25 <= 15 THEN 'Moderate'
               WHEN mean_pm25 <= 35 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS band
FROM g
