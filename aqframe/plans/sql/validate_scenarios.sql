-- Scenario checks: normalised key, completeness, accepted ranges and duplicate keys.
WITH v AS (
  SELECT scenario_id, lower(trim(scenario_id)) AS scenario_key,
         temp_c IS NOT NULL AND wind_kmh IS NOT NULL AND pressure_hpa IS NOT NULL
           AND NOT isnan(temp_c) AND NOT isnan(wind_kmh) AND NOT isnan(pressure_hpa) AS complete,
         temp_c, wind_kmh, pressure_hpa
  FROM scenarios
)
SELECT scenario_id, scenario_key, complete,
       coalesce(complete AND temp_c BETWEEN -5 AND 35 AND wind_kmh BETWEEN 0 AND 80 AND pressure_hpa BETWEEN 950 AND 1045, false) AS in_range,
       count(*) OVER (PARTITION BY scenario_key) > 1 AS duplicate_key
FROM v
