el AS (
  SELECT test_id, load_ohm, CAST(avg(CAST(current_ma AS DECIMAL(38,12))) AS DOUBLE) / 1000 AS i, max(time_s) AS t, max(h2_volume_ml) AS v,
    max(CASE WHEN time_s = 30 THEN voltage_v END) AS u
  FROM bench WHERE run_kind = 'electrolyzer_run' GROUP BY test_id, load_ohm
),
elm AS (
  SELECT *, 2 * 24.05 * 1000 * i * t / (2 * 96485) AS vt FROM el
),
elx AS (
  SELECT *, CASE WHEN t = 0 THEN NULL ELSE 60 * v / t END AS rate,
    CASE WHEN vt = 0 THEN NULL ELSE 100 * v / vt END AS fe,
    CASE WHEN u * i * t = 0 THEN NULL ELSE 100 * 12182.8 * (v / 1000) / (u * i * t) END AS ee
  FROM elm
)
