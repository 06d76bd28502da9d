-- Per station: kept rows, first and last day, latest year and its rounded share of days above 5 µg/m³.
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
), s AS (
  SELECT station_id, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date, CAST(max(year(date)) AS INTEGER) AS latest_year
  FROM kept GROUP BY 1
)
SELECT s.*, round_even(count_if(k.pm25_mean > 5) / count(*) * 100 * 10, 0) / 10 AS latest_pct_above
FROM s JOIN kept k ON k.station_id = s.station_id AND year(k.date) = s.latest_year
GROUP BY ALL
