WITH cells AS (SELECT DISTINCT file, sheet, row_no, col_no, kind, num, text FROM workbook_cells),
sig AS (
  SELECT file, string_agg(sheet || chr(1) || row_no || chr(1) || col_no || chr(1) || kind || chr(1) ||
                          coalesce(CAST(num AS VARCHAR), '<null>') || chr(1) || text, chr(2)
                          ORDER BY sheet, row_no, col_no, kind, num, text) AS content
  FROM cells GROUP BY file
),
g AS (SELECT content, min(file) AS group_file, CAST(count(*) AS BIGINT) AS group_size FROM sig GROUP BY content)
SELECT sig.file, g.group_file, g.group_size FROM sig JOIN g USING (content) WHERE g.group_size > 1
