-- Days per health band of daily PM2.5 and their share, per station and year.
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
), banded AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year,
         CASE WHEN pm25_mean <= 5 THEN 'Good' WHEN pm25_mean <= 15 THEN 'Moderate'
              WHEN pm25_mean <= 35 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS band
  FROM kept
)
SELECT station_id, year, band, count(*) AS n_days,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY station_id, year) AS pct_days
FROM banded GROUP BY 1, 2, 3
