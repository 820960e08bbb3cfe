WITH b AS (
  SELECT DISTINCT study_id, round, batch, cycle_min, source = 'measured' AS measured
  FROM production_batches WHERE cycle_min IS NOT NULL AND NOT isnan(cycle_min)
),
pairs AS (
  SELECT m.study_id, m.round, m.batch, r.study_id AS reported_study_id, r.round AS reported_round,
    m.cycle_min AS measured_min, r.cycle_min AS reported_min, abs(m.cycle_min - r.cycle_min) <= 0.05 AS agrees
  FROM b m JOIN b r ON m.batch = r.batch AND m.measured AND NOT r.measured
),
counts AS (
  SELECT study_id, round, reported_study_id, reported_round, count_if(agrees) AS same, count_if(NOT agrees) AS other
  FROM pairs GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY study_id, round ORDER BY same DESC, other, reported_study_id, reported_round) AS place
  FROM counts WHERE same >= 4 AND same > other
)
SELECT pairs.* FROM pairs JOIN ranked USING (study_id, round, reported_study_id, reported_round) WHERE place = 1
