WITH {clean}
SELECT recording_id, 0.5 * floor(time_s / 0.5) AS bin_start_s, CAST(count(*) AS BIGINT) AS samples,
  avg(u_cap_v) AS u_cap_v_mean, avg(i_cap_a) AS i_cap_a_mean
FROM clean GROUP BY recording_id, floor(time_s / 0.5)
