WITH {pv_load}
SELECT * FROM loaded
UNION ALL
SELECT dataset, label, condition, irradiance_wm2, module_temp_c, area_cm2, inst_isc_a, inst_voc_v, inst_ff_pct,
  inst_vmpp_v, inst_impp_a, inst_pmpp_w, inst_eta_pct
FROM pv_sweeps WHERE dataset NOT IN (SELECT dataset FROM loaded)
