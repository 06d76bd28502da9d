-- Distinct deliveries whose station is unknown, whose city differs from the registry, or whose date is outside service.
WITH rows AS (SELECT DISTINCT station_id, date, loaded_at, city_code FROM daily_obs),
c AS (
  SELECT r.station_id, r.date, r.loaded_at,
    CASE WHEN s.station_id IS NULL THEN 'unknown_station'
         WHEN r.city_code IS DISTINCT FROM s.city_code THEN 'city_mismatch'
         WHEN r.date < s.opened_on OR (s.closed_on IS NOT NULL AND r.date >= s.closed_on) THEN 'outside_service'
    END AS problem
  FROM rows r LEFT JOIN stations s USING (station_id)
)
SELECT * FROM c WHERE problem IS NOT NULL
