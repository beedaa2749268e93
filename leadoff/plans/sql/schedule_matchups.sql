-- uses: listed_halves
SELECT
  game_id, game_date, inning_topbot, inning_topbot || '_1st' AS half_inning, team, pitcher_name,
  home_name, away_name, is_home_team, season
FROM listed_halves
WHERE has_starters
