WITH c AS (
  SELECT file, row_no, text AS label,
    CASE trim(text, ' ' || chr(9) || chr(10) || chr(13))
      WHEN 'Li polymer' THEN 'LiPo' WHEN 'pb battery' THEN 'Lead-acid' WHEN 'NiZn' THEN 'NiZn' WHEN 'NiMH' THEN 'NiMH' END AS battery
  FROM workbook_cells
  WHERE sheet = 'Tabelle1' AND starts_with(file, 'battery_') AND col_no = 5 AND row_no BETWEEN 3 AND 6
)
SELECT file, row_no, label, battery, battery IS NULL AS rejected FROM c
