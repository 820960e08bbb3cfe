ui AS (
  SELECT * FROM iu_points
  WHERE sweep_kind = 'ui_curve'
    AND NOT coalesce(battery = 'Li-Ion' AND load_resistance_ohm = 1, false)
    AND NOT coalesce(battery = 'Lead-acid' AND current_ma >= 200, false)
    AND NOT coalesce(battery = 'Lead-acid' AND current_ma IS NULL, false)
),
fit AS (
  SELECT test_id, battery, CAST(regr_count(voltage_v, current_ma) AS BIGINT) AS n,
    regr_slope(voltage_v, current_ma) AS b, regr_intercept(voltage_v, current_ma) AS a,
    max(CASE WHEN voltage_v IS NOT NULL THEN current_ma END) AS hi
  FROM ui GROUP BY test_id, battery
)
