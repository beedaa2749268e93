-- uses: halves
SELECT
  game_pk, inning_topbot, game_date, season, home_team, away_team, team, is_home_team, pitcher,
  key_fangraphs AS idfg
FROM halves LEFT JOIN players ON key_mlbam = pitcher
