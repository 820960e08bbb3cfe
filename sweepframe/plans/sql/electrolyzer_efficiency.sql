WITH {bench}, {electrolyzer}
SELECT test_id, load_ohm, round(1000 * i, 1) AS i_mean_ma, t AS t_s, v AS v_meas_ml,
  round(vt, 1) AS v_theoretical_ml, round(rate, 2) AS production_ml_per_min,
  round(fe, 1) AS faradaic_eff_pct, round(ee, 1) AS energy_eff_pct
FROM elx
