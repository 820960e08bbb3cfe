SELECT 'round_improvement' AS analysis, count(*) AS rows FROM production_rounds
UNION ALL
SELECT 'batch_kpis', count(DISTINCT (study_id, round)) FROM production_batches
UNION ALL
SELECT 'workstation_bottlenecks', count(operation_min) FROM production_stations
