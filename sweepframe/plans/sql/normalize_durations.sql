SELECT file, row_no, col_no, kind,
  CASE WHEN kind IN ('number', 'duration') THEN round_even(num * 1440, 3) END AS minutes
FROM workbook_cells WHERE sheet = 'Round 1' AND col_no IN (4, 10, 16) AND row_no >= 29
