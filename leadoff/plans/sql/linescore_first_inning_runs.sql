-- uses: linescores
WITH games AS (
  SELECT *
  FROM linescores
  LEFT JOIN (
    SELECT DISTINCT ON (game_id) * FROM game_schedule ORDER BY game_id, game_date DESC
  ) USING (game_id)
)
SELECT game_id, 'home' AS side, game_date, home_id AS team_id, home_runs AS runs_1st
FROM games WHERE home_runs IS NOT NULL
UNION ALL
SELECT game_id, 'away', game_date, away_id, away_runs FROM games WHERE away_runs IS NOT NULL
