WITH c AS (
  SELECT file, sheet, row_no, col_no,
    CASE WHEN col_no <= 26 THEN chr(64 + col_no)
         WHEN col_no <= 702 THEN chr(65 + (col_no - 27) // 26) || chr(65 + (col_no - 27) % 26)
         ELSE chr(65 + (col_no - 703) // 676) || chr(65 + ((col_no - 703) // 26) % 26) || chr(65 + (col_no - 703) % 26) END
      || CAST(row_no AS VARCHAR) || '=' || text AS cell
  FROM workbook_cells
),
l AS (SELECT file, sheet, row_no, string_agg(cell, ' | ' ORDER BY col_no) AS line FROM c GROUP BY file, sheet, row_no)
SELECT file, sheet, string_agg(line, chr(10) ORDER BY row_no) AS text FROM l GROUP BY file, sheet
