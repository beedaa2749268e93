SELECT
  model_name,
  game_date,
  row_number() OVER (
    PARTITION BY model_name, game_date ORDER BY p_run DESC, game_id, inning_topbot
  )::INT AS day_rank,
  game_id,
  inning_topbot,
  CASE WHEN inning_topbot = 'Top' THEN away_name ELSE home_name END AS team,
  p_run
FROM (
  SELECT * FROM forecast_log
  WHERE p_run BETWEEN 0 AND 1
  QUALIFY forecast_id = max(forecast_id) OVER (PARTITION BY model_name, game_id, inning_topbot)
)
QUALIFY day_rank <= 5
