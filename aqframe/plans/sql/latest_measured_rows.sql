-- Last sixty measured complete days of each station, numbered from the oldest.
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
)
SELECT station_id, date, CAST(least(cnt, 60) - rn + 1 AS INTEGER) AS pos, pm25_mean, temp_avg, wind_speed, pressure
FROM r WHERE rn <= 60
