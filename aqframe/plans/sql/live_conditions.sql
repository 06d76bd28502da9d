-- Latest usable live reading per station (ties to the greater reply id), else the manual values, with a range check.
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
), last AS (
  SELECT station_id, reply_id, temp, wind, press FROM readings WHERE ok
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY requested_at DESC, reply_id DESC) = 1
), s AS (
  SELECT DISTINCT station_id FROM weather_replies
), r AS (
  SELECT s.station_id, coalesce(l.temp, 12.0) AS temp, coalesce(l.wind, 15.0) AS wind, coalesce(l.press, 1013.0) AS press,
         CASE WHEN l.station_id IS NULL THEN 'default' ELSE 'live' END AS source, l.reply_id
  FROM s LEFT JOIN last l USING (station_id)
)
SELECT *, coalesce(temp BETWEEN -5 AND 35 AND wind BETWEEN 0 AND 80 AND press BETWEEN 950 AND 1045, false) AS in_range FROM r
