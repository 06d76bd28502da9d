-- Supervised frame: target, PM2.5 exactly 1, 2 and 7 calendar days earlier, weather, month and the train flag.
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
SELECT k.station_id, k.date, k.pm25_mean AS target, l1.pm25_mean AS lag_1, l2.pm25_mean AS lag_2, l7.pm25_mean AS lag_7,
       k.temp_avg, k.wind_speed, k.pressure, CAST(month(k.date) AS INTEGER) AS month, k.date <= DATE '2024-12-31' AS is_train
FROM kept k
LEFT JOIN kept l1 ON l1.station_id = k.station_id AND l1.date = k.date - 1
LEFT JOIN kept l2 ON l2.station_id = k.station_id AND l2.date = k.date - 2
LEFT JOIN kept l7 ON l7.station_id = k.station_id AND l7.date = k.date - 7
