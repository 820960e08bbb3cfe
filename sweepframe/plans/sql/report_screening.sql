WITH {report_rules},
c AS (
  SELECT response_id, CAST(count(*) FILTER (WHERE state = 'fail') AS BIGINT) AS fails,
    CAST(count(*) FILTER (WHERE state = 'warn') AS BIGINT) AS warns
  FROM long_rules GROUP BY response_id
)
SELECT rules.response_id, rules.doc_ref, rules.ok AS parsed, coalesce(c.fails, 0) AS fails, coalesce(c.warns, 0) AS warns,
  CASE WHEN NOT rules.ok OR coalesce(c.fails, 0) > 0 THEN 'fail' WHEN coalesce(c.warns, 0) > 0 THEN 'warn' ELSE 'pass' END AS verdict
FROM rules LEFT JOIN c USING (response_id)
