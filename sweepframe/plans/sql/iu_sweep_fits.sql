WITH p AS (
  SELECT *, CASE WHEN sweep_kind IN ('ui_curve', 'electrolyzer_iu') THEN voltage_v ELSE voltage_mv END AS y
  FROM iu_points
),
f AS (
  SELECT test_id, sweep_kind, battery, CAST(regr_count(y, current_ma) AS BIGINT) AS points,
    regr_slope(y, current_ma) AS slope, regr_intercept(y, current_ma) AS intercept
  FROM p GROUP BY test_id, sweep_kind, battery
)
SELECT test_id, sweep_kind, battery, CASE WHEN sweep_kind IN ('ui_curve', 'electrolyzer_iu') THEN 'V' ELSE 'mV' END AS unit,
  points, CASE WHEN isnan(slope) THEN NULL ELSE slope END AS slope,
  CASE WHEN isnan(intercept) THEN NULL ELSE intercept END AS intercept
FROM f
