-- PM2.5 per station-year by the first and by the current version of each day, and whether the yearly alert turned.
WITH flagged AS (
  SELECT station_id, date, loaded_at, pm25_mean,
         pm25_mean IS NOT NULL AND NOT isnan(pm25_mean) AND pm10_mean IS NOT NULL AND NOT isnan(pm10_mean)
         AND no2_mean IS NOT NULL AND NOT isnan(no2_mean) AND so2_mean IS NOT NULL AND NOT isnan(so2_mean)
         AND co_mean IS NOT NULL AND NOT isnan(co_mean) AND o3_mean IS NOT NULL AND NOT isnan(o3_mean)
         AND temp_avg IS NOT NULL AND NOT isnan(temp_avg) AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
         AND pressure IS NOT NULL AND NOT isnan(pressure) AND precipitation IS NOT NULL AND NOT isnan(precipitation)
         AND sensor_count IS NOT NULL AS complete
  FROM daily_obs
), first AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(*) AS first_days, avg(pm25_mean) AS first_mean,
         round_even(count_if(pm25_mean > 5) / count(*) * 100 * 10, 0) / 10 AS first_pct
  FROM (SELECT * FROM flagged QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at) = 1)
  WHERE complete GROUP BY ALL
), latest AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(*) AS current_days, avg(pm25_mean) AS current_mean,
         round_even(count_if(pm25_mean > 5) / count(*) * 100 * 10, 0) / 10 AS current_pct
  FROM (SELECT * FROM flagged QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC) = 1)
  WHERE complete GROUP BY ALL
), revised AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year, count_if(versions > 1) AS revised_days
  FROM (SELECT station_id, date, count(DISTINCT loaded_at) AS versions FROM daily_obs GROUP BY ALL) GROUP BY ALL
)
SELECT station_id, year, revised_days, coalesce(first_days, 0) AS first_days, coalesce(current_days, 0) AS current_days,
       first_mean, current_mean, first_pct, current_pct, (first_pct > 40) <> (current_pct > 40) AS alert_changed
FROM first FULL JOIN latest USING (station_id, year) JOIN revised USING (station_id, year)
