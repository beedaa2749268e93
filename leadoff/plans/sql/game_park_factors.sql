SELECT
  game_pk, home_team, game_date, t.park_id, park_name, latitude, longitude,
  if(isnan(run_factor), NULL, run_factor) AS run_factor,
  if(isnan(hr_factor), NULL, hr_factor) AS hr_factor
FROM (SELECT game_pk, home_team, min(game_date) AS game_date FROM pitches GROUP BY ALL)
LEFT JOIN teams t ON team_abbr = home_team
LEFT JOIN park_factors p ON p.park_id = t.park_id
