WITH {pv_texts},
truth AS (
  SELECT dataset, field, want FROM pv_sweeps
  UNPIVOT INCLUDE NULLS (want FOR field IN (inst_isc_a AS 'Isc', inst_voc_v AS 'Voc', inst_ff_pct AS 'FF', inst_vmpp_v AS 'Vmpp',
                                            inst_impp_a AS 'Impp', inst_pmpp_w AS 'Pmpp', inst_eta_pct AS 'ETA', area_cm2 AS 'Area'))
),
e AS (
  SELECT CASE WHEN v.value IS NULL OR t.want IS NULL THEN NULL
              WHEN t.want = 0 THEN abs(v.value - t.want) ELSE abs(v.value - t.want) / abs(t.want) END AS error
  FROM regex_values v LEFT JOIN truth t ON t.dataset = v.dataset AND t.field = v.field
),
s AS (SELECT CASE WHEN error IS NULL THEN 'MISSING' WHEN error <= 0.001 THEN 'PASS' ELSE 'FAIL' END AS state FROM e)
SELECT 'regex_baseline' AS provider, CAST(count(*) FILTER (WHERE state = 'PASS') AS BIGINT) AS pass,
  CAST(count(*) FILTER (WHERE state = 'FAIL') AS BIGINT) AS fail,
  CAST(count(*) FILTER (WHERE state = 'MISSING') AS BIGINT) AS missing, CAST(count(*) AS BIGINT) AS total,
  CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE state = 'PASS') / count(*) END AS accuracy_pct
FROM s
