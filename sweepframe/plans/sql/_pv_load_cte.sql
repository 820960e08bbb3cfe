s AS (SELECT * FROM workbook_cells WHERE sheet = 'IV-Summary'),
files AS (SELECT DISTINCT file FROM s),
pairs AS (
  SELECT l.file, l.row_no, l.text AS label, v.num
  FROM s l JOIN s v ON v.file = l.file AND v.row_no = l.row_no AND v.col_no = 9 AND v.kind = 'number'
  WHERE l.col_no = 8 AND l.text IN ('Isc', 'Voc', 'FF', 'Vmpp', 'Impp', 'Pmpp', 'ETA', 'Area')
),
kv AS (
  SELECT f.file, regexp_replace(f.file, '\.xlsx$', '') AS dataset,
    round_even(arg_max(p.num, p.row_no) FILTER (WHERE p.label = 'Area'), 4) AS area_cm2,
    round_even(arg_max(p.num, p.row_no) FILTER (WHERE p.label = 'Isc'), 4) AS inst_isc_a,
    round_even(arg_max(p.num, p.row_no) FILTER (WHERE p.label = 'Voc'), 4) AS inst_voc_v,
    round_even(arg_max(p.num, p.row_no) FILTER (WHERE p.label = 'FF'), 4) AS inst_ff_pct,
    round_even(arg_max(p.num, p.row_no) FILTER (WHERE p.label = 'Vmpp'), 4) AS inst_vmpp_v,
    round_even(arg_max(p.num, p.row_no) FILTER (WHERE p.label = 'Impp'), 4) AS inst_impp_a,
    round_even(arg_max(p.num, p.row_no) FILTER (WHERE p.label = 'Pmpp'), 4) AS inst_pmpp_w,
    round_even(arg_max(p.num, p.row_no) FILTER (WHERE p.label = 'ETA'), 4) AS inst_eta_pct
  FROM files f LEFT JOIN pairs p ON p.file = f.file GROUP BY f.file
),
loaded AS (
  SELECT kv.dataset, m.label, m.condition,
    CASE WHEN m.dataset IS NOT NULL THEN m.irradiance_wm2
         WHEN regexp_matches(kv.dataset, '_([0-9]+)_([0-9]+)C_([0-9]+)_([0-9]+)Wm2')
           THEN CAST(regexp_extract(kv.dataset, '_([0-9]+)_([0-9]+)C_([0-9]+)_([0-9]+)Wm2', 3) || '.' || regexp_extract(kv.dataset, '_([0-9]+)_([0-9]+)C_([0-9]+)_([0-9]+)Wm2', 4) AS DOUBLE)
         WHEN regexp_matches(kv.dataset, '_Curve_([0-9]+)__([0-9]+)_([0-9]+)C')
           THEN CAST(regexp_extract(kv.dataset, '_Curve_([0-9]+)__([0-9]+)_([0-9]+)C', 1) AS DOUBLE) END AS irradiance_wm2,
    CASE WHEN m.dataset IS NOT NULL THEN m.module_temp_c
         WHEN regexp_matches(kv.dataset, '_([0-9]+)_([0-9]+)C_([0-9]+)_([0-9]+)Wm2')
           THEN CAST(regexp_extract(kv.dataset, '_([0-9]+)_([0-9]+)C_([0-9]+)_([0-9]+)Wm2', 1) || '.' || regexp_extract(kv.dataset, '_([0-9]+)_([0-9]+)C_([0-9]+)_([0-9]+)Wm2', 2) AS DOUBLE)
         WHEN regexp_matches(kv.dataset, '_Curve_([0-9]+)__([0-9]+)_([0-9]+)C')
           THEN CAST(regexp_extract(kv.dataset, '_Curve_([0-9]+)__([0-9]+)_([0-9]+)C', 2) || '.' || regexp_extract(kv.dataset, '_Curve_([0-9]+)__([0-9]+)_([0-9]+)C', 3) AS DOUBLE) END AS module_temp_c,
    kv.area_cm2, kv.inst_isc_a, kv.inst_voc_v, kv.inst_ff_pct, kv.inst_vmpp_v, kv.inst_impp_a, kv.inst_pmpp_w, kv.inst_eta_pct
  FROM kv LEFT JOIN pv_sweeps m ON m.dataset = kv.dataset
)
