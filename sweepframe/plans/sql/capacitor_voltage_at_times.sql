WITH {clean},
ats AS (SELECT unnest([5.0, 10.0, 20.0]) AS at_s),
recs AS (SELECT DISTINCT recording_id FROM clean),
v AS (SELECT recording_id, time_s, u_cap_v FROM clean WHERE u_cap_v IS NOT NULL),
b AS (
  SELECT r.recording_id, a.at_s,
    (SELECT max(time_s) FROM v WHERE v.recording_id = r.recording_id AND v.time_s <= a.at_s) AS t0,
    (SELECT min(time_s) FROM v WHERE v.recording_id = r.recording_id AND v.time_s > a.at_s) AS t1
  FROM recs r CROSS JOIN ats a
)
SELECT b.recording_id, b.at_s,
  v0.u_cap_v + (b.at_s - b.t0) * (v1.u_cap_v - v0.u_cap_v) / (b.t1 - b.t0) AS u_cap_v
FROM b
LEFT JOIN v v0 ON v0.recording_id = b.recording_id AND v0.time_s = b.t0
LEFT JOIN v v1 ON v1.recording_id = b.recording_id AND v1.time_s = b.t1
