WITH c AS (SELECT * FROM workbook_cells WHERE sheet = 'Tabelle1' AND starts_with(file, 'battery_') AND row_no BETWEEN 3 AND 14),
spine AS (SELECT f.file, r.row_no FROM (SELECT DISTINCT file FROM workbook_cells WHERE sheet = 'Tabelle1' AND starts_with(file, 'battery_')) f
          CROSS JOIN (SELECT unnest(range(3, 15)) AS row_no) r),
w AS (
  SELECT s.file, s.row_no,
    max(CASE WHEN col_no = 17 AND kind = 'number' THEN num END) AS load,
    max(CASE WHEN col_no = 18 AND kind = 'number' THEN num END) AS v1, max(CASE WHEN col_no = 19 AND kind = 'number' THEN num END) AS i1,
    max(CASE WHEN col_no = 20 AND kind = 'number' THEN num END) AS v2, max(CASE WHEN col_no = 21 AND kind = 'number' THEN num END) AS i2,
    max(CASE WHEN col_no = 22 AND kind = 'number' THEN num END) AS v3, max(CASE WHEN col_no = 23 AND kind = 'number' THEN num END) AS i3
  FROM spine s LEFT JOIN c ON c.file = s.file AND c.row_no = s.row_no GROUP BY s.file, s.row_no
)
SELECT file, CAST(row_no AS INTEGER) AS row_no, 'Li-Ion' AS battery, load AS load_resistance_ohm, v1 AS voltage_v, i1 AS current_ma FROM w
UNION ALL SELECT file, CAST(row_no AS INTEGER), 'NiMH', load, v2, i2 FROM w
UNION ALL SELECT file, CAST(row_no AS INTEGER), 'Lead-acid', load, v3, i3 FROM w
