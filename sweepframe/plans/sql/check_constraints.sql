WITH offending AS (
  SELECT 'not_null_phase' AS rule, * FROM bench_samples WHERE run_kind = 'cycle_test' AND phase IS NULL
  UNION ALL
  SELECT 'check_phase', * FROM bench_samples WHERE phase NOT IN ('discharge', 'charge')
)
SELECT 'primary_key' AS rule, test_id, run_kind, run_no, time_s, count(*) AS rows
FROM bench_samples GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT rule, test_id, run_kind, run_no, time_s, count(*) AS rows FROM offending GROUP BY ALL
