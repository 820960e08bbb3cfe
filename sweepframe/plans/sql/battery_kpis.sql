WITH d AS (
  SELECT *, CASE WHEN weight_g = 0 THEN NULL ELSE capacity_current_mah * ocv_measured_v / weight_g END AS density
  FROM battery_specs
)
SELECT test_id, battery, round(100 * soc, 1) AS soc_pct, capacity_max_mah,
  round(capacity_current_mah, 0) AS capacity_now_mah, round(density, 1) AS energy_density_mwh_per_g,
  CAST(rank() OVER (PARTITION BY test_id ORDER BY density DESC NULLS LAST) AS BIGINT) AS density_rank
FROM d
