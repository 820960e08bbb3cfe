latest AS (
  SELECT provider, doc_ref, max(response_id) AS response_id FROM model_responses WHERE doc_kind = 'pv_export' GROUP BY provider, doc_ref
),
truth AS (
  SELECT dataset, field, want FROM pv_sweeps
  UNPIVOT INCLUDE NULLS (want FOR field IN (inst_isc_a AS 'Isc', inst_voc_v AS 'Voc', inst_ff_pct AS 'FF', inst_vmpp_v AS 'Vmpp',
                                            inst_impp_a AS 'Impp', inst_pmpp_w AS 'Pmpp', inst_eta_pct AS 'ETA', area_cm2 AS 'Area'))
),
e AS (
  SELECT a.provider, a.doc_ref AS dataset, a.field, a.value AS got, t.want,
    CASE WHEN a.value IS NULL OR t.want IS NULL THEN NULL
         WHEN t.want = 0 THEN abs(a.value - t.want) ELSE abs(a.value - t.want) / abs(t.want) END AS error
  FROM answers a JOIN latest l ON l.response_id = a.response_id
  LEFT JOIN truth t ON t.dataset = a.doc_ref AND t.field = a.field
),
scores AS (
  SELECT *, CASE WHEN error IS NULL THEN 'MISSING' WHEN error <= 0.001 THEN 'PASS' ELSE 'FAIL' END AS state FROM e
)
