-- Current table: per station-day the delivered row with the greatest loaded_at, all columns unchanged.
SELECT * FROM daily_obs
QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY loaded_at DESC) = 1
