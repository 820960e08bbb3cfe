WITH cols AS (
  SELECT table_name, CAST(count(*) AS BIGINT) AS columns FROM information_schema.columns GROUP BY table_name
),
counts AS (
  SELECT 'regulator_samples' AS table_name, count(*) AS n FROM regulator_samples
  UNION ALL SELECT 'bench_samples', count(*) FROM bench_samples
  UNION ALL SELECT 'iu_points', count(*) FROM iu_points
  UNION ALL SELECT 'weighings', count(*) FROM weighings
  UNION ALL SELECT 'battery_specs', count(*) FROM battery_specs
  UNION ALL SELECT 'production_batches', count(*) FROM production_batches
  UNION ALL SELECT 'production_stations', count(*) FROM production_stations
  UNION ALL SELECT 'production_rounds', count(*) FROM production_rounds
  UNION ALL SELECT 'pv_sweeps', count(*) FROM pv_sweeps
  UNION ALL SELECT 'pv_points', count(*) FROM pv_points
  UNION ALL SELECT 'workbook_cells', count(*) FROM workbook_cells
  UNION ALL SELECT 'model_responses', count(*) FROM model_responses
)
SELECT counts.table_name, cols.columns, CAST(counts.n AS BIGINT) AS rows FROM counts JOIN cols USING (table_name)
