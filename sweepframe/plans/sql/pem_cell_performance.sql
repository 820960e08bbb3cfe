WITH c AS (SELECT *, current_ma * voltage_mv / 1000 AS p FROM iu_points WHERE sweep_kind = 'pem_cell_iu'),
pk AS (
  SELECT test_id, p, current_ma, voltage_mv, load_resistance_ohm,
    row_number() OVER (PARTITION BY test_id ORDER BY p DESC, sample_no) AS rn
  FROM c WHERE p IS NOT NULL
),
f AS (
  SELECT test_id,
    regr_intercept(CASE WHEN setup = 2 AND current_ma BETWEEN 69 AND 114 THEN voltage_mv END, CASE WHEN setup = 2 AND current_ma BETWEEN 69 AND 114 THEN current_ma END) AS a,
    regr_slope(CASE WHEN setup = 2 AND current_ma BETWEEN 69 AND 114 THEN voltage_mv END, CASE WHEN setup = 2 AND current_ma BETWEEN 69 AND 114 THEN current_ma END) AS b
  FROM c GROUP BY test_id
),
g AS (SELECT test_id, CASE WHEN isnan(a) THEN NULL ELSE a END AS a, CASE WHEN isnan(b) THEN NULL ELSE b END AS b FROM f)
SELECT g.test_id, round(pk.p, 1) AS p_max_mw, pk.current_ma AS i_at_pmax_ma, pk.voltage_mv AS u_at_pmax_mv,
  pk.load_resistance_ohm AS r_load_at_pmax_ohm, round(a, 0) AS u0_extrapolated_mv, round(-b, 2) AS ri_ohm,
  round(CASE WHEN a = 0 THEN NULL ELSE 100 * pk.voltage_mv / a END, 1) AS voltage_eff_at_pmax_pct
FROM g LEFT JOIN pk ON pk.test_id = g.test_id AND pk.rn = 1
