-- uses: linescores
SELECT
  game_id, response_id, n_responses, away_runs, home_runs,
  CASE
    WHEN away_runs > 0 OR home_runs > 0 THEN 'RUN'
    WHEN away_runs IS NOT NULL AND home_runs IS NOT NULL THEN 'NO_RUN'
    ELSE 'OPEN'
  END AS outcome
FROM linescores
JOIN (SELECT game_id, count(*) AS n_responses FROM linescore_responses GROUP BY ALL) USING (game_id)
