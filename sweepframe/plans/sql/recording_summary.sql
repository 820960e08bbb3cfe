WITH {clean}
SELECT rig, topology, CAST(count(DISTINCT recording_id) AS BIGINT) AS recordings,
  CAST(count(*) AS BIGINT) AS samples, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
  max(u_cap_v) AS max_u_cap_v, avg(i_in_a) AS mean_i_in_a
FROM clean GROUP BY rig, topology
