-- Every registered station with its last delivery, last measured complete day, that day's PM2.5, band and days since 2026-01-01.
WITH cur AS (
  SELECT * FROM daily_obs
  QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC) = 1
), m AS (
  SELECT station_id, date, pm25_mean FROM cur WHERE (pm25_mean IS NOT NULL AND NOT isnan(pm25_mean) AND pm10_mean IS NOT NULL AND NOT isnan(pm10_mean)
    AND no2_mean IS NOT NULL AND NOT isnan(no2_mean) AND so2_mean IS NOT NULL AND NOT isnan(so2_mean)
    AND co_mean IS NOT NULL AND NOT isnan(co_mean) AND o3_mean IS NOT NULL AND NOT isnan(o3_mean)
    AND temp_avg IS NOT NULL AND NOT isnan(temp_avg) AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
    AND pressure IS NOT NULL AND NOT isnan(pressure) AND precipitation IS NOT NULL AND NOT isnan(precipitation)
    AND sensor_count IS NOT NULL) AND sensor_count > 0
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY date DESC) = 1
), d AS (
  SELECT station_id, max(loaded_at) AS last_delivery_at FROM daily_obs GROUP BY 1
)
SELECT s.station_id, s.station_code, s.city_code, d.last_delivery_at, m.date AS last_measured_date, m.pm25_mean AS last_pm25,
       CASE WHEN m.pm25_mean IS NULL THEN NULL WHEN m.pm25_mean <= 5 THEN 'Good' WHEN m.pm25_mean <= 15 THEN 'Moderate'
            WHEN m.pm25_mean <= 35 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS last_band,
       CAST(DATE '2026-01-01' - m.date AS INTEGER) AS days_since
FROM stations s LEFT JOIN d USING (station_id) LEFT JOIN m USING (station_id)
