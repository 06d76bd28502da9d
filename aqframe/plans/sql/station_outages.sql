-- Per station, runs of consecutive days without any delivered row between its first and last delivered day.
WITH d AS (SELECT DISTINCT station_id, date FROM daily_obs),
n AS (SELECT station_id, date, lead(date) OVER (PARTITION BY station_id ORDER BY date) AS nxt FROM d)
SELECT station_id, date + 1 AS start_date, nxt - 1 AS end_date, CAST(nxt - date - 1 AS INTEGER) AS n_days
FROM n WHERE nxt IS NOT NULL AND nxt - date > 1
