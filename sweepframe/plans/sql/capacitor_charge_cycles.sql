WITH {clean},
marked AS (
  SELECT recording_id, time_s, u_cap_v, u_cap_v * i_cap_a AS p,
    CASE WHEN u_cap_v > 2 THEN 'full' WHEN u_cap_v < 0.5 THEN 'empty' END AS state
  FROM clean
),
stepped AS (
  SELECT *, lag(p) OVER w AS prev_p, lag(time_s) OVER w AS prev_t,
    last_value(state IGNORE NULLS) OVER (PARTITION BY recording_id ORDER BY time_s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM marked WINDOW w AS (PARTITION BY recording_id ORDER BY time_s)
),
numbered AS (
  SELECT *, coalesce(state = 'empty' AND before = 'full', false) AS starts,
    1 + count(*) FILTER (state = 'empty' AND before = 'full') OVER (PARTITION BY recording_id ORDER BY time_s) AS cycle
  FROM stepped
)
SELECT recording_id, cycle, min(time_s) AS start_s, max(time_s) AS end_s, count(*) AS samples, max(u_cap_v) AS u_cap_max_v,
  sum((p + prev_p) / 2 * (time_s - prev_t)) FILTER (NOT starts) AS e_cap_j
FROM numbered GROUP BY recording_id, cycle
