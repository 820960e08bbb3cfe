d AS (SELECT * FROM bench WHERE run_kind = 'cap_discharge' AND current_a > 0.05 AND current_a < 1.0),
f AS (
  SELECT test_id, run_no, CAST(count(*) AS BIGINT) AS n, regr_slope(ln(current_a), time_s) AS b,
    regr_intercept(ln(current_a), time_s) AS a, max(time_s) AS hi
  FROM d GROUP BY test_id, run_no
),
g AS (
  SELECT test_id, run_no, n, hi, CASE WHEN isnan(b) THEN NULL ELSE b END AS b, CASE WHEN isnan(a) THEN NULL ELSE a END AS a
  FROM f
),
h AS (SELECT *, CASE WHEN b = 0 THEN NULL ELSE -1 / b END AS tau, exp(a) AS i0 FROM g)
