-- Reporting stations, station-days, mean PM2.5 and share above 5 µg/m³ per registry city and year.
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
SELECT s.city_code, CAST(year(k.date) AS INTEGER) AS year, any_value(c.city_name) AS city_name,
       count(DISTINCT k.station_id) AS stations, count(*) AS station_days, avg(k.pm25_mean) AS mean_pm25,
       100.0 * count_if(k.pm25_mean > 5) / count(*) AS pct_above
FROM kept k JOIN stations s USING (station_id) LEFT JOIN cities c ON c.city_code = s.city_code
GROUP BY 1, 2
