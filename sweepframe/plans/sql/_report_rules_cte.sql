r AS (
  SELECT response_id, doc_ref, trim(replace(replace(body, '```json', ''), '```', ''), ' ' || chr(9) || chr(10) || chr(13)) AS t
  FROM model_responses WHERE doc_kind = 'report'
),
rp0 AS (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS ok FROM r),
rp AS (SELECT response_id, doc_ref, ok, CASE WHEN ok THEN json(t) END AS j FROM rp0),
volts AS (
  SELECT response_id,
    list_concat(
      regexp_extract_all(j, '"(?:[^"\\]|\\.)*_V(?:[^"\\]|\\.)*":(-?[0-9][0-9.]*(?:[eE][+-]?[0-9]+)?)', 1),
      flatten(list_transform(
        regexp_extract_all(j, '"(?:[^"\\]|\\.)*_V(?:[^"\\]|\\.)*":\[(-?[0-9][0-9.]*(?:[eE][+-]?[0-9]+)?(?:,-?[0-9][0-9.]*(?:[eE][+-]?[0-9]+)?)*)\]', 1),
        lambda s: string_split(s, ',')))) AS v
  FROM rp WHERE ok
),
rules AS (
  SELECT rp.response_id, rp.doc_ref, rp.ok,
    CASE WHEN json_type(j, '$.report_type') = 'VARCHAR' AND json_extract_string(j, '$.report_type') <> '' THEN 'pass' ELSE 'fail' END AS type_state,
    CASE WHEN json_type(j, '$.product') = 'VARCHAR' AND json_extract_string(j, '$.product') <> '' THEN 'pass' ELSE 'fail' END AS product_state,
    CASE WHEN coalesce(list_bool_or(list_transform(volts.v, lambda x: TRY_CAST(x AS DOUBLE) IS NULL OR TRY_CAST(x AS DOUBLE) < 0.5 OR TRY_CAST(x AS DOUBLE) > 1000)), false)
         THEN 'fail' ELSE 'pass' END AS voltage_state,
    CASE WHEN json_type(j, '$.capacity_retention_pct') IS NULL THEN NULL
         WHEN json_type(j, '$.capacity_retention_pct') = 'NULL' THEN 'pass'
         WHEN json_type(j, '$.capacity_retention_pct') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              AND CAST(json_extract(j, '$.capacity_retention_pct') AS DOUBLE) BETWEEN 0 AND 120 THEN 'pass'
         ELSE 'fail' END AS retention_state,
    CAST(CASE WHEN json_type(j, '$.anomalies') = 'ARRAY' THEN json_array_length(j, '$.anomalies') ELSE 0 END AS BIGINT) AS n_anom,
    CASE WHEN json_type(j, '$.recommended_actions') = 'ARRAY' AND json_array_length(j, '$.recommended_actions') > 0 THEN 'pass' ELSE 'warn' END AS actions_state
  FROM rp LEFT JOIN volts USING (response_id)
),
long_rules AS (
  SELECT response_id, 'type' AS rule, type_state AS state, CAST(NULL AS BIGINT) AS count FROM rules WHERE ok
  UNION ALL SELECT response_id, 'product', product_state, NULL FROM rules WHERE ok
  UNION ALL SELECT response_id, 'voltage', voltage_state, NULL FROM rules WHERE ok
  UNION ALL SELECT response_id, 'retention', retention_state, NULL FROM rules WHERE ok AND retention_state IS NOT NULL
  UNION ALL SELECT response_id, 'anomalies', CASE WHEN n_anom > 0 THEN 'warn' ELSE 'pass' END, n_anom FROM rules WHERE ok
  UNION ALL SELECT response_id, 'actions', actions_state, NULL FROM rules WHERE ok
)
