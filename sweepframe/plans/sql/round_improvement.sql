SELECT study_id, round, label, horizon_min, utilization_pct, source,
  round(CASE WHEN lag(horizon_min) OVER w = 0 THEN NULL
             ELSE 100 * (lag(horizon_min) OVER w - horizon_min) / lag(horizon_min) OVER w END, 1) AS horizon_reduction_pct,
  round(CASE WHEN first_value(horizon_min) OVER w = 0 THEN NULL
             ELSE 100 * (1 - horizon_min / first_value(horizon_min) OVER w) END, 1) AS vs_baseline_pct
FROM production_rounds WINDOW w AS (PARTITION BY study_id ORDER BY round)
