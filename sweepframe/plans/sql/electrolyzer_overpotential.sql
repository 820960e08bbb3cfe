WITH f AS (
  SELECT test_id, CAST(regr_count(voltage_v, current_ma) AS BIGINT) AS n,
    regr_intercept(voltage_v, current_ma) AS a, regr_slope(voltage_v, current_ma) AS b
  FROM iu_points WHERE sweep_kind = 'electrolyzer_iu' AND load_resistance_ohm <> 100
  GROUP BY test_id
),
g AS (SELECT test_id, n, CASE WHEN isnan(a) THEN NULL ELSE a END AS a, CASE WHEN isnan(b) THEN NULL ELSE b END AS b FROM f)
SELECT test_id, n AS points_used, round(a, 3) AS u_decomposition_v, round(a / 2, 3) AS u_dec_per_cell_v,
  round(a - 2.46, 3) AS overpotential_total_v, round(1000 * b, 2) AS r_electrolyte_ohm
FROM g
