WITH {bench},
c AS (SELECT *, current_ma * voltage_mv / 1000 AS p FROM iu_points WHERE sweep_kind = 'sofc_iu'),
pk AS (
  SELECT test_id, p, load_resistance_ohm,
    row_number() OVER (PARTITION BY test_id ORDER BY p DESC, sample_no) AS rn
  FROM c WHERE p IS NOT NULL
),
f AS (
  SELECT test_id,
    regr_intercept(CASE WHEN load_resistance_ohm > 0 THEN voltage_mv END, CASE WHEN load_resistance_ohm > 0 THEN current_ma END) AS a,
    regr_slope(CASE WHEN load_resistance_ohm > 0 THEN voltage_mv END, CASE WHEN load_resistance_ohm > 0 THEN current_ma END) AS b
  FROM c GROUP BY test_id
),
g AS (SELECT test_id, CASE WHEN isnan(a) THEN NULL ELSE a END AS a, CASE WHEN isnan(b) THEN NULL ELSE b END AS b FROM f),
r AS (
  SELECT test_id, time_s, voltage_mv * current_ma AS p,
    lag(voltage_mv * current_ma) OVER w AS pp, lag(time_s) OVER w AS pt
  FROM bench WHERE run_kind = 'sofc_run' AND voltage_mv IS NOT NULL
  WINDOW w AS (PARTITION BY test_id ORDER BY time_s)
),
e AS (SELECT test_id, sum((p + pp) / 2 * (time_s - pt)) / 1e6 AS el FROM r GROUP BY test_id),
runs AS (SELECT DISTINCT test_id FROM bench_samples WHERE run_kind = 'sofc_run'),
w AS (
  SELECT weighing_id, test_id,
    CASE WHEN regexp_full_match(replace(regexp_replace(before_text, '[^0-9,.]', '', 'g'), ',', '.'), '([0-9]+\.?[0-9]*|\.[0-9]+)')
      THEN CAST(replace(regexp_replace(before_text, '[^0-9,.]', '', 'g'), ',', '.') AS DOUBLE) END
    - CASE WHEN regexp_full_match(replace(regexp_replace(after_text, '[^0-9,.]', '', 'g'), ',', '.'), '([0-9]+\.?[0-9]*|\.[0-9]+)')
      THEN CAST(replace(regexp_replace(after_text, '[^0-9,.]', '', 'g'), ',', '.') AS DOUBLE) END AS dm
  FROM weighings WHERE purpose = 'sofc_burner'
)
SELECT w.weighing_id, w.test_id, round(pk.p, 1) AS p_max_mw, pk.load_resistance_ohm AS r_load_at_pmax_ohm,
  round(g.a, 0) AS u0_extrapolated_mv, round(-g.b, 2) AS ri_ohm, round(e.el, 2) AS e_electrical_j,
  round(w.dm, 4) AS burner_dm_g, round(45700 * w.dm, 0) AS e_chemical_j,
  round(CASE WHEN 45700 * w.dm = 0 THEN NULL ELSE 100 * e.el / (45700 * w.dm) END, 4) AS energy_eff_pct
FROM w JOIN g ON g.test_id = w.test_id JOIN runs ON runs.test_id = w.test_id
LEFT JOIN pk ON pk.test_id = w.test_id AND pk.rn = 1
LEFT JOIN e ON e.test_id = w.test_id
