WITH {clean},
st AS (
  SELECT recording_id, topology, time_s, u_cap_v * i_cap_a AS pc,
    lag(u_cap_v * i_cap_a) OVER w AS prev_pc, lag(time_s) OVER w AS prev_t
  FROM clean WINDOW w AS (PARTITION BY recording_id ORDER BY time_s)
),
a AS (
  SELECT recording_id, max(topology) AS topology, sum((pc + prev_pc) / 2 * (time_s - prev_t)) AS e_cap_j
  FROM st GROUP BY recording_id
)
SELECT CAST(row_number() OVER (ORDER BY e_cap_j DESC, recording_id) AS INTEGER) AS position,
  recording_id, topology, e_cap_j
FROM a WHERE e_cap_j IS NOT NULL ORDER BY e_cap_j DESC, recording_id LIMIT 10
