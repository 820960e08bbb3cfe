WITH {clean}
SELECT recording_id, test_id, rig, topology, time_s, i_in_a, u_in_v, i_cap_a, u_cap_v, logged_at FROM clean
