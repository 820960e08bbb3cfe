WITH {clean},
p AS (SELECT recording_id, time_s, u_in_v, i_in_a, u_in_v * i_in_a AS p_in_w,
        row_number() OVER (PARTITION BY recording_id ORDER BY u_in_v * i_in_a DESC, time_s) AS rn
      FROM clean WHERE u_in_v * i_in_a IS NOT NULL)
SELECT recording_id, time_s, u_in_v, i_in_a, p_in_w FROM p WHERE rn = 1
