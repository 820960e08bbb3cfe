WITH p AS (
  SELECT dataset, voltage_v, current_a, row_number() OVER (PARTITION BY dataset ORDER BY voltage_v, sample_no) AS rn
  FROM pv_points WHERE voltage_v >= 0
)
SELECT dataset, voltage_v AS v_first, -current_a AS isc_first_a FROM p WHERE rn = 1
