-- Yearly exceedance per station over on-time deliveries (under 72 h after midnight UTC of the date), latest on-time version counted when complete.
WITH ontime AS (
  SELECT * FROM daily_obs
  WHERE epoch_us(loaded_at) - CAST(date - DATE '1970-01-01' AS BIGINT) * 86400000000 < 259200000000
), cur AS (
  SELECT * FROM ontime QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC) = 1
)
SELECT station_id, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days, count_if(pm25_mean > 5) AS days_above,
       100.0 * count_if(pm25_mean > 5) / count(*) AS pct_above
FROM cur WHERE pm25_mean IS NOT NULL AND NOT isnan(pm25_mean) AND pm10_mean IS NOT NULL AND NOT isnan(pm10_mean)
    AND no2_mean IS NOT NULL AND NOT isnan(no2_mean) AND so2_mean IS NOT NULL AND NOT isnan(so2_mean)
    AND co_mean IS NOT NULL AND NOT isnan(co_mean) AND o3_mean IS NOT NULL AND NOT isnan(o3_mean)
    AND temp_avg IS NOT NULL AND NOT isnan(temp_avg) AND wind_speed IS NOT NULL AND NOT isnan(wind_speed)
    AND pressure IS NOT NULL AND NOT isnan(pressure) AND precipitation IS NOT NULL AND NOT isnan(precipitation)
    AND sensor_count IS NOT NULL
GROUP BY 1, 2
