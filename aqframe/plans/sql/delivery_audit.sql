-- Per station: rows, exact repeats, station-days, revised days, late first deliveries and the longest first delay.
WITH d AS (
  SELECT station_id, date, count(*) AS rows, count(DISTINCT loaded_at) AS versions, min(loaded_at) AS first_load
  FROM daily_obs GROUP BY 1, 2
), e AS (
  SELECT *, epoch_us(first_load) - CAST(date - DATE '1970-01-01' AS BIGINT) * 86400000000 AS delay FROM d
), dist AS (
  SELECT station_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM daily_obs) GROUP BY 1
)
SELECT e.station_id, sum(rows) AS rows_loaded, sum(rows) - any_value(dist.n_distinct) AS exact_repeats,
       count(*) AS station_days, count_if(versions > 1) AS revised_days, count_if(delay > 259200000000) AS late_days,
       CAST(floor(max(delay) / 86400000000) AS INTEGER) AS max_first_delay_days
FROM e JOIN dist USING (station_id) GROUP BY e.station_id
