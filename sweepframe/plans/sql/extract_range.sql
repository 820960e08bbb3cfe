WITH c AS (SELECT * FROM workbook_cells WHERE sheet = 'Tabelle1' AND starts_with(file, 'battery_')),
spine AS (SELECT f.file, r.row_no FROM (SELECT DISTINCT file FROM c) f CROSS JOIN (SELECT unnest(range(3, 7)) AS row_no) r)
SELECT s.file, CAST(s.row_no AS INTEGER) AS row_no,
  max(CASE WHEN col_no = 5 THEN text END) AS label, max(CASE WHEN col_no = 6 THEN text END) AS v_max,
  max(CASE WHEN col_no = 7 THEN text END) AS ocv, max(CASE WHEN col_no = 8 THEN text END) AS mean_v,
  max(CASE WHEN col_no = 10 THEN text END) AS weight, max(CASE WHEN col_no = 12 THEN text END) AS soc,
  max(CASE WHEN col_no = 13 THEN text END) AS cap_max, max(CASE WHEN col_no = 14 THEN text END) AS cap_now
FROM spine s LEFT JOIN c ON c.file = s.file AND c.row_no = s.row_no
GROUP BY s.file, s.row_no
