SELECT
  model_name,
  game_id,
  arg_max(game_date, forecast_id) AS game_date,
  arg_max(away_name || ' @ ' || home_name, forecast_id) AS matchup,
  avg(p_run) FILTER (inning_topbot = 'Top') AS p_run_top,
  1 - p_run_top AS p_no_run_top,
  avg(p_run) FILTER (inning_topbot = 'Bot') AS p_run_bot,
  1 - p_run_bot AS p_no_run_bot,
  1 - p_no_run_top * p_no_run_bot AS p_run_total,
  1 - p_run_total AS p_no_run_total
FROM forecast_log
WHERE p_run BETWEEN 0 AND 1 AND inning_topbot IN ('Top', 'Bot')
GROUP BY model_name, game_id
