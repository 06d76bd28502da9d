-- Runs of at least three consecutive calendar days with PM2.5 above 15 per station.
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
), h AS (
  SELECT station_id, date, pm25_mean,
         date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS island
  FROM kept WHERE pm25_mean > 15
)
SELECT station_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       max(pm25_mean) AS peak_pm25, avg(pm25_mean) AS mean_pm25
FROM h GROUP BY station_id, island HAVING count(*) >= 3
