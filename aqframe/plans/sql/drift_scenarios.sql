-- Weather of each complete scenario after each of seven days of drift, step by step with clipping.
WITH RECURSIVE d(scenario_id, step, temp, wind, press) AS (
  SELECT scenario_id, 1, temp_c + 0.1, least(greatest(wind_kmh * 1.02, 0.0), 80.0), least(greatest(pressure_hpa * 0.999, 950.0), 1045.0)
  FROM scenarios WHERE temp_c IS NOT NULL AND wind_kmh IS NOT NULL AND pressure_hpa IS NOT NULL
  UNION ALL
  SELECT scenario_id, step + 1, temp + 0.1, least(greatest(wind * 1.02, 0.0), 80.0), least(greatest(press * 0.999, 950.0), 1045.0)
  FROM d WHERE step < 7
)
SELECT scenario_id, CAST(step AS INTEGER) AS step, temp, wind, press FROM d
