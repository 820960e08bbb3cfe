WITH {bench}, {discharge_fit},
r AS (
  SELECT test_id, run_no, sum(voltage_v * current_a) AS vi,
    sum(CASE WHEN voltage_v IS NOT NULL THEN current_a * current_a END) AS ii
  FROM d GROUP BY test_id, run_no
),
c AS (SELECT h.*, CASE WHEN r.ii = 0 THEN NULL ELSE r.vi / r.ii END AS rl FROM h JOIN r USING (test_id, run_no))
SELECT test_id, run_no, n AS points_used, round(tau, 3) AS tau_s, round(rl, 3) AS r_load_ohm,
  round(CASE WHEN rl = 0 THEN NULL ELSE tau / rl END, 4) AS capacitance_f
FROM c
