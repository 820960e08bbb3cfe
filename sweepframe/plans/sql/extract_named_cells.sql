WITH c AS (SELECT * FROM workbook_cells WHERE sheet = 'Tabelle1' AND starts_with(file, 'battery_'))
SELECT file,
  max(CASE WHEN row_no = 4 AND col_no = 3 THEN text END) AS electrode1_before,
  max(CASE WHEN row_no = 5 AND col_no = 3 THEN text END) AS electrode2_before,
  max(CASE WHEN row_no = 6 AND col_no = 3 THEN text END) AS current,
  max(CASE WHEN row_no = 7 AND col_no = 3 THEN text END) AS minutes,
  max(CASE WHEN row_no = 11 AND col_no = 3 THEN text END) AS electrode1_after,
  max(CASE WHEN row_no = 12 AND col_no = 3 THEN text END) AS electrode2_after
FROM c GROUP BY file
