-- Min and range of the four forecast features over measured complete days up to 2024-12-31, all stations pooled.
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
), m AS (
  SELECT * FROM kept WHERE sensor_count > 0 AND date <= DATE '2024-12-31'
)
SELECT 0 AS position, 'pm25_mean' AS feature, min(pm25_mean) AS data_min, max(pm25_mean) - min(pm25_mean) AS data_range, count(*) AS n_rows FROM m
UNION ALL SELECT 1, 'temp_avg', min(temp_avg), max(temp_avg) - min(temp_avg), count(*) FROM m
UNION ALL SELECT 2, 'wind_speed', min(wind_speed), max(wind_speed) - min(wind_speed), count(*) FROM m
UNION ALL SELECT 3, 'pressure', min(pressure), max(pressure) - min(pressure), count(*) FROM m
