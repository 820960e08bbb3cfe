WITH series AS (
  SELECT campaign_id, module_temp_c AS t, list_max([-p.voltage_v * p.current_a FOR p IN points]) AS pmax,
    list_max([p.voltage_v FOR p IN points]) AS voc
  FROM pv_temperature_sweeps
),
fits AS (
  SELECT campaign_id, regr_slope(pmax, t) AS slope, regr_intercept(pmax, t) AS intercept
  FROM series WHERE t IS NOT NULL AND pmax IS NOT NULL AND voc IS NOT NULL GROUP BY campaign_id
),
peaks AS (SELECT dataset, max(-voltage_v * current_a) AS pmax_w FROM pv_points GROUP BY dataset),
moved AS (
  SELECT *, pmax_w * 1000 / nullif(irradiance_wm2, 0) / nullif(1 + slope / nullif(intercept + 25 * slope, 0) * (module_temp_c - 25), 0) AS stc
  FROM pv_sweeps JOIN peaks USING (dataset) LEFT JOIN fits USING (campaign_id)
)
SELECT dataset, campaign_id, pmax_w, stc AS pmax_stc_w, 100 * stc / nullif(area_cm2 / 10000 * 1000, 0) AS eta_stc_pct, inst_eta_pct
FROM moved
