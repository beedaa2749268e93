SELECT
  *,
  (p_run >= 0.5)::INT AS called,
  CASE WHEN actual = 1 THEN p_run WHEN actual = 0 THEN 1 - p_run END AS given,
  CASE WHEN given IS NOT NULL THEN -ln(least(greatest(given, 1e-15), 1 - 1e-15)) END AS loss,
  CASE
    WHEN p_run >= 0.75 THEN 'High RUN'
    WHEN p_run >= 0.65 THEN 'Moderate RUN'
    WHEN p_run <= 0.25 THEN 'High NO_RUN'
    WHEN p_run <= 0.35 THEN 'Moderate NO_RUN'
    WHEN p_run IS NOT NULL THEN 'Low Confidence'
  END AS tier
FROM (SELECT * REPLACE (CASE WHEN p_run BETWEEN 0 AND 1 THEN p_run END AS p_run) FROM forecast_log)
