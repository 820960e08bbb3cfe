WITH {bench}, {discharge_fit}
SELECT test_id, run_no, n AS points_used, round(tau, 3) AS tau_s, round(i0, 3) AS i0_extrapolated_a FROM h
