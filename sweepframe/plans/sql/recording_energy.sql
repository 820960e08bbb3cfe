WITH {clean},
st AS (
  SELECT recording_id, topology, time_s,
    u_cap_v * i_cap_a AS pc, u_in_v * i_in_a AS pi,
    lag(u_cap_v * i_cap_a) OVER w AS prev_pc, lag(u_in_v * i_in_a) OVER w AS prev_pi,
    lag(time_s) OVER w AS prev_t
  FROM clean WINDOW w AS (PARTITION BY recording_id ORDER BY time_s)
),
a AS (
  SELECT recording_id, max(topology) AS topology, count(*) AS samples,
    max(time_s) - min(time_s) AS duration_s,
    sum((pi + prev_pi) / 2 * (time_s - prev_t)) AS e_in_j,
    sum((pc + prev_pc) / 2 * (time_s - prev_t)) AS e_cap_j
  FROM st GROUP BY recording_id
)
SELECT recording_id, topology, CAST(samples AS BIGINT) AS samples, duration_s, e_in_j, e_cap_j,
  CASE WHEN e_in_j = 0 THEN NULL ELSE 100 * e_cap_j / e_in_j END AS efficiency_pct
FROM a
