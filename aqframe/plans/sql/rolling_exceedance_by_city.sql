-- Per registry city and day: station-days, and the share above 5 µg/m³ over the trailing 365 calendar days.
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
), d AS (
  SELECT s.city_code, k.date, count(*) AS station_days, count_if(k.pm25_mean > 5) AS above
  FROM kept k JOIN stations s USING (station_id) GROUP BY 1, 2
)
SELECT city_code, date, station_days,
       sum(station_days) OVER w AS trailing_station_days,
       100.0 * sum(above) OVER w / sum(station_days) OVER w AS trailing_pct_above
FROM d
WINDOW w AS (PARTITION BY city_code ORDER BY date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW)
