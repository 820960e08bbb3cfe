WITH b AS (SELECT DISTINCT ON (study_id, round, batch) * FROM production_batches)
SELECT study_id, round, CAST(count(*) AS BIGINT) AS batches, round(CAST(avg(CAST(cycle_min AS DECIMAL(38,12))) AS DOUBLE), 1) AS avg_cycle_min,
  round(min(cycle_min), 1) AS best_batch_min, round(max(cycle_min), 1) AS worst_batch_min,
  round(CAST(avg(CAST(waiting_min AS DECIMAL(38,12))) AS DOUBLE), 1) AS avg_waiting_min,
  round(CASE WHEN sum(cycle_min) = 0 THEN NULL ELSE 100 * CAST(sum(CAST(waiting_min AS DECIMAL(38,12))) AS DOUBLE) / CAST(sum(CAST(cycle_min AS DECIMAL(38,12))) AS DOUBLE) END, 1) AS waiting_share_pct,
  max(source) AS source
FROM b GROUP BY study_id, round
