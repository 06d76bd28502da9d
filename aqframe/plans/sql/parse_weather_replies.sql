-- Every weather reply with its ok flag and rounded readings (wind converted from m/s to km/h); error text is not compared.
WITH parsed AS (
  SELECT *,
    CASE
      WHEN status <> 200 THEN 'status'
      WHEN NOT coalesce(json_valid(body), false) THEN 'json'
      WHEN json_type(body) <> 'OBJECT' THEN 'top'
      WHEN json_type(body, '$.current') IS NOT NULL AND json_type(body, '$.current') <> 'OBJECT' THEN 'current'
      WHEN coalesce(json_type(body, '$.current.temperature_2m'), 'BIGINT') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'field'
      WHEN coalesce(json_type(body, '$.current.wind_speed_10m'), 'BIGINT') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'field'
      WHEN coalesce(json_type(body, '$.current.surface_pressure'), 'BIGINT') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'field'
    END AS failure
  FROM weather_replies
), readings AS (
  SELECT *, failure IS NULL AS ok,
    CASE WHEN failure IS NULL THEN CAST(printf('%.1f', coalesce(CAST(json_extract(body, '$.current.temperature_2m') AS DOUBLE), 12.0)) AS DOUBLE) END AS temp,
    CASE WHEN failure IS NULL THEN CAST(printf('%.1f', coalesce(CAST(json_extract(body, '$.current.wind_speed_10m') AS DOUBLE), 4.5) * 3.6) AS DOUBLE) END AS wind,
    CASE WHEN failure IS NULL THEN CAST(printf('%.1f', coalesce(CAST(json_extract(body, '$.current.surface_pressure') AS DOUBLE), 1013.0)) AS DOUBLE) END AS press
  FROM parsed
)
SELECT reply_id, station_id, requested_at, ok, temp, wind, press FROM readings
