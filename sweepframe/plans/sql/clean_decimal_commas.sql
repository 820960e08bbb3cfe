WITH w AS (
  SELECT weighing_id, before_text, after_text,
    replace(trim(before_text), ',', '.') AS b, replace(trim(after_text), ',', '.') AS a
  FROM weighings WHERE purpose IN ('faraday_cathode', 'faraday_anode')
),
p AS (
  SELECT weighing_id, before_text, after_text,
    CASE WHEN regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(b AS DOUBLE) END AS before_g,
    CASE WHEN regexp_full_match(a, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(a AS DOUBLE) END AS after_g
  FROM w
)
SELECT weighing_id, before_g, after_g,
  (before_text IS NOT NULL AND before_g IS NULL) OR (after_text IS NOT NULL AND after_g IS NULL) AS rejected
FROM p
