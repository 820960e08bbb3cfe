WITH c AS (SELECT * FROM workbook_cells WHERE starts_with(file, 'discharge_')),
h AS (SELECT file, sheet, col_no, text AS header FROM c WHERE row_no = 1 AND text IN ('t / s', 'I_A1 / A', 'U_B1 / V')),
b AS (
  SELECT c.file, c.row_no, h.header, CASE WHEN c.kind = 'number' THEN c.num END AS v
  FROM c JOIN h ON h.file = c.file AND h.sheet = c.sheet AND h.col_no = c.col_no WHERE c.row_no >= 2
)
SELECT file, TRY_CAST(nullif(regexp_extract(file, '_run([0-9]+)', 1), '') AS BIGINT) AS run, row_no,
  max(CASE WHEN header = 't / s' THEN v END) AS time_s,
  max(CASE WHEN header = 'I_A1 / A' THEN v END) AS current_a,
  max(CASE WHEN header = 'U_B1 / V' THEN v END) AS voltage_v
FROM b GROUP BY file, row_no
