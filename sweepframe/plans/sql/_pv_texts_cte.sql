c AS (
  SELECT file, row_no, col_no,
    CASE WHEN col_no <= 26 THEN chr(64 + col_no)
         WHEN col_no <= 702 THEN chr(65 + (col_no - 27) // 26) || chr(65 + (col_no - 27) % 26)
         ELSE chr(65 + (col_no - 703) // 676) || chr(65 + ((col_no - 703) // 26) % 26) || chr(65 + (col_no - 703) % 26) END
      || CAST(row_no AS VARCHAR) || '=' || text AS cell
  FROM workbook_cells WHERE sheet = 'IV-Summary'
),
l AS (SELECT file, row_no, string_agg(cell, ' | ' ORDER BY col_no) AS line FROM c GROUP BY file, row_no),
texts AS (SELECT regexp_replace(file, '\.xlsx$', '') AS dataset, string_agg(line, chr(10) ORDER BY row_no) AS text FROM l GROUP BY file),
fields AS (SELECT unnest(['Isc', 'Voc', 'FF', 'Vmpp', 'Impp', 'Pmpp', 'ETA', 'Area']) AS field),
regex_values AS (
  SELECT t.dataset, f.field,
    TRY_CAST(nullif(regexp_extract(t.text, '=' || f.field || '\b[^\n]*?=(-?[0-9.]+(?:[eE]-?[0-9]+)?)', 1), '') AS DOUBLE) AS value
  FROM texts t CROSS JOIN fields f
)
