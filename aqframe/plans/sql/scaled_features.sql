-- Last sixty measured days per station scaled by the stored min-max statistics, a zero range dividing by 1.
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
), r AS (
  SELECT station_id, date, pm25_mean, temp_avg, wind_speed, pressure,
         row_number() OVER (PARTITION BY station_id ORDER BY date DESC) AS rn,
         count(*) OVER (PARTITION BY station_id) AS cnt
  FROM kept WHERE sensor_count > 0
), s AS (
  SELECT max(CASE WHEN position = 0 THEN data_min END) AS m0, max(CASE WHEN position = 0 THEN CASE WHEN data_range = 0 THEN 1 ELSE data_range END END) AS r0,
         max(CASE WHEN position = 1 THEN data_min END) AS m1, max(CASE WHEN position = 1 THEN CASE WHEN data_range = 0 THEN 1 ELSE data_range END END) AS r1,
         max(CASE WHEN position = 2 THEN data_min END) AS m2, max(CASE WHEN position = 2 THEN CASE WHEN data_range = 0 THEN 1 ELSE data_range END END) AS r2,
         max(CASE WHEN position = 3 THEN data_min END) AS m3, max(CASE WHEN position = 3 THEN CASE WHEN data_range = 0 THEN 1 ELSE data_range END END) AS r3
  FROM scaler_stats
)
SELECT station_id, date, CAST(least(cnt, 60) - rn + 1 AS INTEGER) AS pos,
       (pm25_mean - m0) / r0 AS pm25_s, (temp_avg - m1) / r1 AS temp_s, (wind_speed - m2) / r2 AS wind_s, (pressure - m3) / r3 AS pressure_s
FROM r, s WHERE rn <= 60
