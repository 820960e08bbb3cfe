WITH {clean}
SELECT recording_id, time_s, u_cap_v,
  lag(u_cap_v) OVER w AS prev_u_cap_v, time_s - lag(time_s) OVER w AS dt_s
FROM clean WINDOW w AS (PARTITION BY recording_id ORDER BY time_s)
