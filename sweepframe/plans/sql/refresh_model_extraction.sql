WITH {pv_texts},
r AS (
  SELECT *, trim(replace(replace(body, '```json', ''), '```', ''), ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM model_responses WHERE doc_kind = 'pv_export' AND provider = 'provider_a'
),
usable AS (SELECT * FROM r WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END),
given AS (
  SELECT x.text, u.t, row_number() OVER (PARTITION BY x.text ORDER BY u.received_at DESC, u.response_id DESC) AS n
  FROM usable u JOIN texts x ON u.doc_ref = x.dataset
),
files AS (SELECT DISTINCT file FROM workbook_cells WHERE sheet = 'IV-Summary')
SELECT f.file, v.field,
  CASE WHEN g.t IS NULL THEN v.value
       WHEN json_type(g.t, '$."' || v.field || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract(g.t, '$."' || v.field || '"') AS DOUBLE) END AS value,
  CASE WHEN g.t IS NULL THEN 'regex_baseline' ELSE 'provider_a' END AS provider
FROM files f
JOIN texts x ON x.dataset = regexp_replace(f.file, '\.xlsx$', '')
JOIN regex_values v ON v.dataset = x.dataset
LEFT JOIN given g ON g.text = x.text AND g.n = 1
