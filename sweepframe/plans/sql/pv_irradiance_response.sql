WITH {pv_figures},
f AS (
  SELECT campaign_id, CAST(regr_count(isc, irradiance_wm2) AS BIGINT) AS n,
    regr_slope(isc, irradiance_wm2) AS bi, regr_intercept(isc, irradiance_wm2) AS ai,
    regr_slope(pmax, irradiance_wm2) AS bp
  FROM m WHERE condition = 'irradiance_series' AND irradiance_wm2 IS NOT NULL AND isc IS NOT NULL AND pmax IS NOT NULL
  GROUP BY campaign_id
)
SELECT campaign_id, n AS points,
  round(1000 * CASE WHEN isnan(bi) THEN NULL ELSE bi END, 3) AS isc_slope_ma_per_wm2,
  round(CASE WHEN isnan(ai) THEN NULL ELSE ai END, 3) AS isc_intercept_a,
  round(CASE WHEN isnan(bp) THEN NULL ELSE bp END, 4) AS pmax_slope_w_per_wm2
FROM f
