WITH {bench},
c AS (
  SELECT test_id, phase, time_s, voltage_v, current_ma,
    lag(voltage_v) OVER w AS pv, lag(time_s) OVER w AS pt
  FROM bench WHERE run_kind = 'cycle_test' WINDOW w AS (PARTITION BY test_id, phase ORDER BY time_s)
),
e AS (
  SELECT test_id, phase,
    sum(CASE WHEN voltage_v IS NOT NULL AND pv IS NOT NULL THEN (voltage_v + pv) / 2 * (time_s - pt) END)
    * max(CASE WHEN voltage_v IS NOT NULL AND pv IS NOT NULL THEN current_ma END) / 1000 AS en
  FROM c GROUP BY test_id, phase
),
t AS (
  SELECT test_id, max(CASE WHEN phase = 'discharge' THEN en END) AS d, max(CASE WHEN phase = 'charge' THEN en END) AS c
  FROM e GROUP BY test_id
)
SELECT test_id, round(d, 2) AS w_discharge_j, round(c, 2) AS w_charge_j,
  round(CASE WHEN c = 0 THEN NULL ELSE 100 * d / c END, 1) AS voltage_efficiency_pct
FROM t
