WITH runs AS (
  SELECT DISTINCT test_id, run_no, time_s, power_w, current_a FROM bench_samples
  WHERE run_kind = 'pem_stack_run' AND power_w IS NOT NULL AND current_a IS NOT NULL
),
steps AS (
  SELECT *, time_s - lag(time_s) OVER w AS dt, (power_w + lag(power_w) OVER w) / 2 AS p, (current_a + lag(current_a) OVER w) / 2 AS i
  FROM runs WINDOW w AS (PARTITION BY test_id, run_no ORDER BY time_s)
),
sums AS (
  SELECT test_id, run_no, count(*) AS samples, sum(p * dt) AS e, sum(i * dt) AS q, 13 * 24.05 * sum(i * dt) / (2 * 96485) AS h2_l
  FROM steps GROUP BY test_id, run_no
)
SELECT test_id, run_no, samples, e AS e_electrical_j, q AS charge_c, h2_l,
  CASE WHEN h2_l <> 0 THEN 100 * e / (12182.8 * h2_l) END AS efficiency_pct
FROM sums
