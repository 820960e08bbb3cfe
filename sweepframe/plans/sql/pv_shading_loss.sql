WITH {pv_figures},
s AS (SELECT * FROM m WHERE condition IN ('shading_ref', 'shading')),
r AS (SELECT campaign_id, dataset AS ref_dataset, pmax AS ref_pmax FROM m WHERE condition = 'shading_ref')
SELECT s.campaign_id, s.dataset, r.ref_dataset, s.label, round(s.pmax, 1) AS pmax_w,
  round(CASE WHEN r.ref_pmax = 0 THEN NULL ELSE 100 * (1 - s.pmax / r.ref_pmax) END, 1) AS power_loss_pct
FROM s JOIN r ON r.campaign_id = s.campaign_id
