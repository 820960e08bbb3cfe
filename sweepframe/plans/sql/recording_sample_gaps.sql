WITH times AS (
  SELECT recording_id, time_s FROM regulator_samples UNION SELECT recording_id, time_s FROM logger_samples
),
steps AS (
  SELECT recording_id, time_s, lag(time_s) OVER w AS prev FROM times WINDOW w AS (PARTITION BY recording_id ORDER BY time_s)
),
medians AS (
  SELECT recording_id, median(time_s - prev) AS m FROM steps WHERE prev IS NOT NULL GROUP BY recording_id
)
SELECT recording_id, prev AS gap_start_s, time_s AS gap_end_s, time_s - prev AS step_s, m AS median_step_s,
  CAST(floor((time_s - prev) / m + 0.5) AS BIGINT) - 1 AS missing_samples, m > 1.5 * sample_interval_s AS slow_logger
FROM steps JOIN medians USING (recording_id) LEFT JOIN recording_rates USING (recording_id)
WHERE time_s - prev > 1.5 * m
