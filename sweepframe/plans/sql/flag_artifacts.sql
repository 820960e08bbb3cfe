WITH r AS (
  SELECT point_id, test_id, battery,
    CASE WHEN battery = 'Li-Ion' AND load_resistance_ohm = 1 THEN 'li_ion_at_1_ohm'
         WHEN battery = 'Lead-acid' AND current_ma >= 200 THEN 'lead_acid_clipped'
         WHEN battery = 'Lead-acid' AND current_ma IS NULL THEN 'rule_unknown' END AS reason
  FROM iu_points WHERE sweep_kind = 'ui_curve'
)
SELECT point_id, test_id, battery, reason IS NOT NULL AS excluded, reason FROM r
