-- Slope of each station's rounded yearly exceedance percentage over 2022-2025 and its direction.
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
), y AS (
  SELECT station_id, year(date) AS year, round_even(count_if(pm25_mean > 5) / count(*) * 100 * 10, 0) / 10 AS pct
  FROM kept WHERE year(date) BETWEEN 2022 AND 2025 GROUP BY 1, 2
), g AS (
  SELECT station_id, count(*) AS n_years,
         CASE WHEN count(*) >= 2 AND regr_sxx(pct, year) > 0 THEN regr_sxy(pct, year) / regr_sxx(pct, year) END AS slope
  FROM y GROUP BY 1
)
SELECT station_id, n_years, slope,
       CASE WHEN slope > 0 THEN 'Worsening' WHEN slope < 0 THEN 'Improving' ELSE 'Stable' END AS verdict
FROM g
