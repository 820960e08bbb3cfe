br AS (
  SELECT dataset, max(CASE WHEN voltage_v <= 0 THEN voltage_v END) AS v0,
    min(CASE WHEN voltage_v > 0 THEN voltage_v END) AS v1,
    max(-voltage_v * current_a) AS pmax, max(voltage_v) AS voc
  FROM pv_points GROUP BY dataset
),
fig AS (
  SELECT br.dataset, br.pmax, br.voc,
    -((SELECT current_a FROM pv_points p WHERE p.dataset = br.dataset AND p.voltage_v = br.v0 ORDER BY sample_no LIMIT 1)
      + (0 - br.v0) * ((SELECT current_a FROM pv_points p WHERE p.dataset = br.dataset AND p.voltage_v = br.v1 ORDER BY sample_no LIMIT 1)
                       - (SELECT current_a FROM pv_points p WHERE p.dataset = br.dataset AND p.voltage_v = br.v0 ORDER BY sample_no LIMIT 1))
        / (br.v1 - br.v0)) AS isc
  FROM br
),
m AS (
  SELECT s.*, fig.isc, fig.pmax, fig.voc,
    CASE WHEN fig.isc * fig.voc = 0 THEN NULL ELSE 100 * fig.pmax / (fig.isc * fig.voc) END AS ff,
    CASE WHEN s.area_cm2 / 10000 * s.irradiance_wm2 = 0 THEN NULL
         ELSE 100 * fig.pmax / (s.area_cm2 / 10000 * s.irradiance_wm2) END AS eta
  FROM fig JOIN pv_sweeps s ON s.dataset = fig.dataset
)
