bench AS (SELECT DISTINCT ON (test_id, run_kind, run_no, time_s) * FROM bench_samples)
