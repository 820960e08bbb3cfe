WITH {pv_figures}
SELECT dataset, label, irradiance_wm2 AS g_wm2, module_temp_c AS t_c, round(isc, 2) AS isc_a,
  round(inst_isc_a, 2) AS inst_isc_a, round(voc, 1) AS voc_v, round(pmax, 1) AS pmax_w,
  round(inst_pmpp_w, 1) AS inst_pmax_w, round(ff, 1) AS ff_pct, round(eta, 2) AS eta_actual_pct,
  round(inst_eta_pct, 2) AS inst_eta_pct
FROM m
