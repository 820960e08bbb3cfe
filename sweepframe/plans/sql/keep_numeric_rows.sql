WITH c AS (SELECT * FROM workbook_cells WHERE sheet = 'IV-Raw' AND row_no >= 5 AND col_no IN (4, 5) AND kind = 'number'),
r AS (
  SELECT file, row_no, max(CASE WHEN col_no = 4 THEN num END) AS v, max(CASE WHEN col_no = 5 THEN num END) AS i,
    count(*) FILTER (WHERE col_no = 4) AS nv, count(*) FILTER (WHERE col_no = 5) AS ni
  FROM c GROUP BY file, row_no
)
SELECT regexp_replace(file, '\.xlsx$', '') AS dataset, row_no, round_even(v, 5) AS voltage_v, round_even(i, 6) AS current_a
FROM r WHERE nv > 0 AND ni > 0
