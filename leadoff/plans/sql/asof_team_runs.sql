-- uses: finished_games
SELECT
  team_id,
  game_date,
  count(game_id) AS n_games,
  count(runs) AS n_linescores,
  avg(runs) AS runs_rolling10_team
FROM (
  SELECT d.team_id, d.game_date, f.game_id, f.runs
  FROM (SELECT DISTINCT unnest([home_id, away_id]) AS team_id, game_date FROM game_schedule) d
  LEFT JOIN finished_games f ON f.team_id = d.team_id AND f.game_date < d.game_date
  QUALIFY row_number() OVER (
    PARTITION BY d.team_id, d.game_date ORDER BY f.game_date DESC, f.game_id DESC
  ) <= 10
)
GROUP BY ALL
