WITH {clean},
st AS (
  SELECT recording_id, test_id, topology, time_s, u_cap_v, u_cap_v * i_cap_a AS p,
    lag(u_cap_v * i_cap_a) OVER w AS prev_p, lag(time_s) OVER w AS prev_t
  FROM clean WHERE time_s <= 25 WINDOW w AS (PARTITION BY recording_id ORDER BY time_s)
),
a AS (
  SELECT recording_id, max(test_id) AS test_id, max(topology) AS topology,
    sum((p + prev_p) / 2 * (time_s - prev_t)) AS e,
    max(CASE WHEN prev_p IS NOT NULL THEN u_cap_v END) AS u,
    count(*) FILTER (WHERE prev_p IS NOT NULL) AS n
  FROM st GROUP BY recording_id
)
SELECT test_id, recording_id, topology, round(e, 3) AS e_to_cap_j, round(u, 2) AS u_cap_reached_v,
  CAST(rank() OVER (PARTITION BY test_id ORDER BY e DESC NULLS LAST) AS BIGINT) AS rank
FROM a WHERE n > 0
