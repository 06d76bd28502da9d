-- One alert per distinct delivered row with PM2.5 above 15, banded Unhealthy up to 35 and Very Unhealthy above.
SELECT DISTINCT station_id, date, loaded_at, pm25_mean,
       CASE WHEN pm25_mean <= 35 THEN 'Unhealthy' ELSE 'Very Unhealthy' END AS band
FROM daily_obs WHERE pm25_mean IS NOT NULL AND NOT isnan(pm25_mean) AND pm25_mean > 15
