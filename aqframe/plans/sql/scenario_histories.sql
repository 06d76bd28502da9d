-- Each station's 60-day window with the weather of its last five days replaced by each applicable valid scenario.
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
         row_number() OVER (PARTITION BY station_id ORDER BY date DESC) AS rn
  FROM kept WHERE sensor_count > 0
), w AS (
  SELECT station_id, list([pm25_mean, temp_avg, wind_speed, pressure] ORDER BY date) AS win
  FROM r WHERE rn <= 60 GROUP BY 1 HAVING count(*) = 60
), v AS (
  SELECT * FROM scenarios
  WHERE temp_c BETWEEN -5 AND 35 AND wind_kmh BETWEEN 0 AND 80 AND pressure_hpa BETWEEN 950 AND 1045
)
SELECT w.station_id, v.scenario_id,
       list_transform(w.win, lambda x, i: CASE WHEN i > 55 THEN [x[1], v.temp_c, v.wind_kmh, v.pressure_hpa] ELSE x END) AS "window"
FROM w LEFT JOIN stations s USING (station_id)
JOIN v ON v.city_code IS NULL OR v.city_code = s.city_code
