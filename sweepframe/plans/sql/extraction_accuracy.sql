WITH {responses}, {scores}
SELECT provider, CAST(count(*) FILTER (WHERE state = 'PASS') AS BIGINT) AS pass,
  CAST(count(*) FILTER (WHERE state = 'FAIL') AS BIGINT) AS fail,
  CAST(count(*) FILTER (WHERE state = 'MISSING') AS BIGINT) AS missing,
  CAST(count(*) AS BIGINT) AS total,
  100.0 * count(*) FILTER (WHERE state = 'PASS') / count(*) AS accuracy_pct
FROM scores GROUP BY provider
