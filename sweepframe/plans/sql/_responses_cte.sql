fields AS (SELECT unnest(['Isc', 'Voc', 'FF', 'Vmpp', 'Impp', 'Pmpp', 'ETA', 'Area']) AS field),
r AS (
  SELECT *, trim(replace(replace(body, '```json', ''), '```', ''), ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM model_responses WHERE doc_kind = 'pv_export'
),
rp0 AS (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS ok FROM r),
rp AS (SELECT *, CASE WHEN ok THEN t END AS tok FROM rp0),
answers AS (
  SELECT rp.response_id, rp.doc_ref, rp.provider, f.field, rp.ok AS parsed_ok,
    CASE WHEN json_type(rp.tok, '$."' || f.field || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(json_extract(rp.tok, '$."' || f.field || '"') AS DOUBLE) END AS value
  FROM rp CROSS JOIN fields f
)
