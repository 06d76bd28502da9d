-- Default scores overridden field by field by each model's latest stored score, with skill, label, baseline and best flags.
WITH defaults(model, mae, rmse) AS (VALUES
  ('arima', 5.28, 7.61), ('sarima', 5.02, 7.63), ('lstm', 4.62, 6.96), ('xgboost', 3.24, 5.46), ('xgboost_tuned', 3.19, 5.42),
  ('random_forest', 3.07, 5.22), ('rf_ensemble_run', 4.36, 6.77), ('stacked_ensemble', 4.69, 7.26), ('bilstm_attention', 2.34, 3.18)
), latest AS (
  SELECT lower(trim(model)) AS model, mae, rmse FROM model_metrics
  QUALIFY row_number() OVER (PARTITION BY lower(trim(model)) ORDER BY stored_at DESC) = 1
), m AS (
  SELECT coalesce(d.model, l.model) AS model, CAST(coalesce(l.mae, d.mae) AS DOUBLE) AS mae, CAST(coalesce(l.rmse, d.rmse) AS DOUBLE) AS rmse
  FROM defaults d FULL OUTER JOIN latest l ON l.model = d.model
), s AS (
  SELECT *, CAST(round_even((1 - rmse / max(CASE WHEN model = 'arima' THEN rmse END) OVER ()) * 100, 0) AS INTEGER) AS skill_pct,
         row_number() OVER (ORDER BY rmse NULLS LAST, model) AS best
  FROM m
)
SELECT model, mae, rmse, skill_pct,
       CASE WHEN skill_pct > 0 THEN '−' || CAST(abs(skill_pct) AS VARCHAR) || '%' WHEN skill_pct = 0 THEN 'baseline'
            WHEN skill_pct < 0 THEN '+' || CAST(abs(skill_pct) AS VARCHAR) || '% (worse)' END AS label,
       model = 'arima' AS is_baseline, best = 1 AND rmse IS NOT NULL AS is_best
FROM s
