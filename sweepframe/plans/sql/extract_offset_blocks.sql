WITH c AS (SELECT * FROM workbook_cells WHERE sheet = 'Round 1'),
spine AS (SELECT f.file, o.off FROM (SELECT DISTINCT file FROM c) f CROSS JOIN (SELECT unnest(range(8)) AS off) o)
SELECT s.file, CAST(s.off + 1 AS BIGINT) AS batch,
  (SELECT kind FROM c WHERE c.file = s.file AND c.col_no = 4 AND c.row_no = 29 + s.off) AS cycle_kind,
  (SELECT num FROM c WHERE c.file = s.file AND c.col_no = 4 AND c.row_no = 29 + s.off) AS cycle_num,
  (SELECT kind FROM c WHERE c.file = s.file AND c.col_no = 10 AND c.row_no = 29 + s.off) AS waiting_kind,
  (SELECT num FROM c WHERE c.file = s.file AND c.col_no = 10 AND c.row_no = 29 + s.off) AS waiting_num,
  (SELECT kind FROM c WHERE c.file = s.file AND c.col_no = 4 AND c.row_no = 42 + s.off) AS processing_kind,
  (SELECT num FROM c WHERE c.file = s.file AND c.col_no = 4 AND c.row_no = 42 + s.off) AS processing_num
FROM spine s
