-- Per station and year: span days inside the year, delivered, complete, measured and missing days.
WITH cur AS (
  SELECT * FROM daily_obs
  QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC) = 1
), flags AS (
  SELECT station_id, date, (pm25_mean IS NOT NULL AND NOT isnan(pm25_mean) AND pm10_mean IS NOT NULL AND NOT isnan(pm10_mean)
    AND no2_mean IS NOT NULL AND NOT isnan(no2_mean) AND so2_mean IS NOT NULL AND NOT isnan(so2_mean)
    AND co_mean IS NOT NULL AND NOT isnan(co_mean) AND o3_mean IS NOT NULL AND NOT isnan(o3_mean)
    AND temp_avg IS NOT NULL AND NOT isnan(temp_avg) AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
    AND pressure IS NOT NULL AND NOT isnan(pressure) AND precipitation IS NOT NULL AND NOT isnan(precipitation)
    AND sensor_count IS NOT NULL) AS complete,
         (pm25_mean IS NOT NULL AND NOT isnan(pm25_mean) AND pm10_mean IS NOT NULL AND NOT isnan(pm10_mean)
    AND no2_mean IS NOT NULL AND NOT isnan(no2_mean) AND so2_mean IS NOT NULL AND NOT isnan(so2_mean)
    AND co_mean IS NOT NULL AND NOT isnan(co_mean) AND o3_mean IS NOT NULL AND NOT isnan(o3_mean)
    AND temp_avg IS NOT NULL AND NOT isnan(temp_avg) AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
    AND pressure IS NOT NULL AND NOT isnan(pressure) AND precipitation IS NOT NULL AND NOT isnan(precipitation)
    AND sensor_count IS NOT NULL) AND sensor_count > 0 AS measured,
         min(date) OVER (PARTITION BY station_id) AS lo, max(date) OVER (PARTITION BY station_id) AS hi
  FROM cur
), g AS (
  SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(*) AS delivered_days,
         count_if(complete) AS complete_days, count_if(measured) AS measured_days, any_value(lo) AS lo, any_value(hi) AS hi
  FROM flags GROUP BY 1, 2
), s AS (
  SELECT *, CAST(least(hi, make_date(year, 12, 31)) - greatest(lo, make_date(year, 1, 1)) + 1 AS INTEGER) AS span_days FROM g
)
SELECT station_id, year, span_days, delivered_days, complete_days, measured_days,
       CAST(span_days - delivered_days AS BIGINT) AS missing_days, 100.0 * complete_days / span_days AS completeness_pct
FROM s
