-- uses: decisions
SELECT
  forecast_id,
  p_run,
  1 - p_run AS p_no_run,
  ['NO_RUN', 'RUN'][called + 1] AS prediction,
  2 * abs(p_run - 0.5) AS confidence,
  0.5::DOUBLE AS threshold,
  tier
FROM decisions
