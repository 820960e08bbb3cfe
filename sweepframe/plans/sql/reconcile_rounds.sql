WITH b AS (SELECT DISTINCT ON (study_id, round, batch) * FROM production_batches WHERE round IN (3, 4)),
s AS (
  SELECT study_id FROM b GROUP BY study_id
  HAVING count(*) FILTER (WHERE round = 3) > 0 AND count(*) FILTER (WHERE round = 4) > 0
),
pairs AS (
  SELECT r3.study_id, r3.cycle_min AS c3, r4.cycle_min AS c4
  FROM b r3 JOIN b r4 ON r3.study_id = r4.study_id AND r3.batch = r4.batch AND r3.round = 3 AND r4.round = 4
  WHERE r3.cycle_min IS NOT NULL AND r4.cycle_min IS NOT NULL
)
SELECT s.study_id,
  CAST((SELECT count(*) FROM pairs p WHERE p.study_id = s.study_id) AS BIGINT) AS compared,
  CAST((SELECT count(*) FROM pairs p WHERE p.study_id = s.study_id AND abs(c3 - c4) <= 0.05) AS BIGINT) AS matched,
  CAST((SELECT count(*) FROM pairs p WHERE p.study_id = s.study_id AND NOT abs(c3 - c4) <= 0.05) AS BIGINT) AS differing,
  (SELECT max(source) FROM b WHERE b.study_id = s.study_id AND round = 4) AS round4_source
FROM s
