-- uses: listings, linescores
SELECT
  team_id,
  game_id,
  game_date,
  CASE WHEN team_id = home_id THEN home_runs ELSE away_runs END AS runs
FROM (SELECT *, unnest(list_distinct([home_id, away_id])) AS team_id FROM listings)
LEFT JOIN linescores USING (game_id)
WHERE status = 'Final'
