-- Mean live and recorded weather per station and measure over the UTC dates that have both; absent readings don't count.
WITH usable AS (
  SELECT station_id, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS date, body FROM weather_replies
  WHERE status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT'
    AND coalesce(json_type(body, '$.current'), 'OBJECT') = 'OBJECT'
    AND coalesce(json_type(body, '$.current.temperature_2m'), 'BIGINT') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(body, '$.current.wind_speed_10m'), 'BIGINT') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(json_type(body, '$.current.surface_pressure'), 'BIGINT') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), readings AS (
  SELECT station_id, date, unnest(['temp', 'wind', 'press']) AS measure, unnest([
    CAST(json_extract(body, '$.current.temperature_2m') AS DOUBLE),
    CAST(json_extract(body, '$.current.wind_speed_10m') AS DOUBLE) * 3.6,
    CAST(json_extract(body, '$.current.surface_pressure') AS DOUBLE)]) AS value
  FROM usable
), live AS (
  SELECT station_id, date, measure, avg(CAST(printf('%.1f', value) AS DOUBLE)) AS live FROM readings WHERE value IS NOT NULL GROUP BY ALL
), cur AS (
  SELECT * FROM daily_obs QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC) = 1
), recorded AS (
  SELECT station_id, date, unnest(['temp', 'wind', 'press']) AS measure, unnest([temp_avg, wind_speed, pressure]) AS recorded FROM cur
)
SELECT station_id, measure, count(*) AS n_days, avg(live) AS live_mean, avg(recorded) AS recorded_mean, avg(live) - avg(recorded) AS bias,
       CASE WHEN avg(recorded) <> 0 THEN avg(live) / avg(recorded) END AS ratio
FROM live JOIN recorded USING (station_id, date, measure) WHERE isfinite(recorded) GROUP BY ALL
