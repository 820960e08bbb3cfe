WITH {ui_fit},
k AS (SELECT unnest(range(20)) AS point)
SELECT test_id, battery, CAST(point AS INTEGER) AS point, point * hi / 19.0 AS current_ma,
  a + b * (point * hi / 19.0) AS voltage_v
FROM fit CROSS JOIN k
WHERE b IS NOT NULL AND a IS NOT NULL AND NOT isnan(b) AND NOT isnan(a)
