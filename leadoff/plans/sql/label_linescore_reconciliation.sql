-- uses: halves, linescores
SELECT
  game_pk,
  inning_topbot,
  summed_runs,
  runs_1st AS range_runs,
  CASE WHEN inning_topbot = 'Top' THEN away_runs ELSE home_runs END AS linescore_runs,
  CASE
    WHEN linescore_runs IS NULL THEN 'no_linescore'
    WHEN (summed_runs > 0) <> (linescore_runs > 0) THEN 'label_differs'
    WHEN summed_runs <> linescore_runs THEN 'sum_differs'
    WHEN range_runs <> linescore_runs THEN 'range_differs'
    ELSE 'agree'
  END AS verdict
FROM halves LEFT JOIN linescores ON game_id = game_pk
