WITH games AS (
  SELECT
    game_date,
    game_id,
    arg_max(away_name || ' @ ' || home_name, forecast_id) AS matchup,
    avg(p_run) FILTER (inning_topbot = 'Top') AS p_run_top,
    1 - p_run_top AS p_no_run_top,
    avg(p_run) FILTER (inning_topbot = 'Bot') AS p_run_bot,
    1 - p_run_bot AS p_no_run_bot,
    1 - p_no_run_top * p_no_run_bot AS p_run_total,
    1 - p_run_total AS p_no_run_total
  FROM forecast_log
  WHERE model_name = 'boosted' AND p_run BETWEEN 0 AND 1 AND inning_topbot IN ('Top', 'Bot')
  GROUP BY game_date, game_id
)
SELECT
  game_date,
  game_id,
  row_number() OVER (
    PARTITION BY game_date ORDER BY p_run_total::DECIMAL(13, 12) DESC NULLS LAST, game_id
  ) AS report_rank,
  matchup,
  round(p_run_top::DECIMAL(13, 12), 3)::VARCHAR AS p_run_top,
  round(p_no_run_top::DECIMAL(13, 12), 3)::VARCHAR AS p_no_run_top,
  round(p_run_bot::DECIMAL(13, 12), 3)::VARCHAR AS p_run_bot,
  round(p_no_run_bot::DECIMAL(13, 12), 3)::VARCHAR AS p_no_run_bot,
  round(p_run_total::DECIMAL(13, 12), 3)::VARCHAR AS p_run_total,
  round(p_no_run_total::DECIMAL(13, 12), 3)::VARCHAR AS p_no_run_total
FROM games
