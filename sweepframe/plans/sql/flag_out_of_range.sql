WITH {bench}, {electrolyzer}
SELECT test_id, battery, CAST(NULL AS DOUBLE) AS load_ohm, 'soc_pct' AS metric, 100 * soc AS value
FROM battery_specs WHERE 100 * soc < 20
UNION ALL
SELECT test_id, CAST(NULL AS VARCHAR), load_ohm, 'faradaic_eff_pct', fe FROM elx WHERE fe > 100
UNION ALL
SELECT test_id, CAST(NULL AS VARCHAR), load_ohm, 'energy_eff_pct', ee FROM elx WHERE ee > 100
