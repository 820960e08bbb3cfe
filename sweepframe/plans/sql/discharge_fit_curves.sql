WITH {bench}, {discharge_fit},
k AS (SELECT unnest(range(50)) AS point)
SELECT test_id, run_no, CAST(point AS INTEGER) AS point, point * hi / 49.0 AS time_s,
  i0 * exp(-(point * hi / 49.0) / tau) AS current_a
FROM h CROSS JOIN k WHERE tau IS NOT NULL AND i0 IS NOT NULL
