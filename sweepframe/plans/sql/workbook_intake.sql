WITH content AS (
  SELECT file, hash(list_sort(list(DISTINCT (sheet, row_no, col_no, kind, num, text)))) AS h FROM workbook_cells GROUP BY file
),
copies AS (
  SELECT file, nullif(first_value(file) OVER (PARTITION BY h ORDER BY length(file), file), file) AS copy_of FROM content
),
kinds AS (
  SELECT file, CASE
    WHEN bool_or(sheet = 'IV-Summary') THEN 'pv_export'
    WHEN bool_or(sheet = 'Round 1' OR sheet = 'Sheet1' AND row_no = 45 AND col_no = 11 AND kind IN ('number', 'duration')) THEN 'production'
    WHEN bool_or(text = 't / s' AND row_no = 2) THEN 'regulator'
    WHEN bool_or(text = 't / s' AND row_no = 1) THEN 'discharge'
    WHEN bool_or(kind = 'text' AND sheet = 'Tabelle1' AND row_no = 59 AND col_no = 8) THEN 'hydrogen'
    WHEN bool_or(kind = 'text' AND sheet = 'Tabelle1' AND row_no BETWEEN 3 AND 6 AND col_no = 5) THEN 'battery'
    ELSE 'unknown' END AS kind
  FROM workbook_cells GROUP BY file
),
bad AS (
  SELECT file, bool_or(CASE WHEN col_no = 5 AND row_no <= 6 THEN trim(text) NOT IN ('Li polymer', 'pb battery', 'NiZn', 'NiMH')
    ELSE kind <> 'number' AND NOT regexp_full_match(trim(replace(text, ',', '.')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') END) AS rejected
  FROM workbook_cells
  WHERE sheet = 'Tabelle1' AND (col_no = 3 AND row_no IN (4, 5, 6, 7, 11, 12) OR col_no BETWEEN 5 AND 14 AND row_no BETWEEN 3 AND 6
    OR col_no BETWEEN 17 AND 23 AND row_no BETWEEN 3 AND 14 OR col_no IN (17, 18, 21, 22) AND row_no BETWEEN 19 AND 29)
  GROUP BY file
)
SELECT file, kind, copy_of, CASE WHEN copy_of IS NOT NULL THEN 'copy' WHEN kind = 'unknown' THEN 'unknown'
  WHEN kind = 'battery' AND rejected THEN 'rejected' ELSE 'loaded' END AS status
FROM kinds JOIN copies USING (file) LEFT JOIN bad USING (file)
