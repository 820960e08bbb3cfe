WITH {ui_fit}
SELECT test_id, battery, n AS points_used,
  round(-1000 * CASE WHEN isnan(b) THEN NULL ELSE b END, 2) AS internal_resistance_ohm,
  round(CASE WHEN isnan(a) THEN NULL ELSE a END, 3) AS u0_intercept_v
FROM fit
