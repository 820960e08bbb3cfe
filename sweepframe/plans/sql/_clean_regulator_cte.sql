clean AS (
  SELECT DISTINCT ON (recording_id, time_s)
    recording_id, test_id, rig,
    CASE lower(trim(topology))
      WHEN 'series regulator' THEN 'Series Regulator'
      WHEN 'shunt regulator' THEN 'Shunt Regulator'
      WHEN 'pwm' THEN 'PWM'
      WHEN 'shunt regulator + load' THEN 'Shunt Regulator + Load'
      WHEN 'mpp + shunt' THEN 'MPP + Shunt'
    END AS topology,
    time_s,
    CASE WHEN isnan(i_in_a) THEN NULL ELSE i_in_a END AS i_in_a,
    CASE WHEN isnan(u_in_v) THEN NULL ELSE u_in_v END AS u_in_v,
    CASE WHEN isnan(i_cap_a) THEN NULL ELSE i_cap_a END AS i_cap_a,
    CASE WHEN isnan(u_cap_v) THEN NULL ELSE u_cap_v END AS u_cap_v,
    logged_at
  FROM regulator_samples
)
