-- uses: listings, weather
SELECT
  game_id, g.game_date, t.park_id,
  if(isnan(run_factor), NULL, run_factor) AS run_factor,
  if(isnan(hr_factor), NULL, hr_factor) AS hr_factor,
  temperature, humidity, pressure, wind_speed, wind_dir
FROM listings g
LEFT JOIN teams t ON team_id = home_id
LEFT JOIN park_factors p ON p.park_id = t.park_id
LEFT JOIN weather w
  ON w.game_date = g.game_date AND w.latitude = p.latitude AND w.longitude = p.longitude
