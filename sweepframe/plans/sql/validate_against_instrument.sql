WITH {pv_figures},
pairs AS (
  SELECT dataset, 'isc' AS metric, isc AS recomputed, inst_isc_a AS instrument FROM m
  UNION ALL
  SELECT dataset, 'pmax', pmax, inst_pmpp_w FROM m
),
d AS (SELECT *, CASE WHEN instrument = 0 THEN NULL ELSE 100 * (recomputed - instrument) / instrument END AS deviation_pct FROM pairs)
SELECT dataset, metric, recomputed, instrument, deviation_pct, abs(deviation_pct) <= 0.2 AS within FROM d
