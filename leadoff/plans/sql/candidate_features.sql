-- uses: team_lagged_offense, pitcher_lagged_form, provider_rates, game_park_factors, weather
WITH known_xera AS (
  SELECT game_pk, o.pitcher, avg(xera_season) OVER five AS xera_rolling
  FROM outings o LEFT JOIN provider_rates r ON r.pitcher = o.pitcher AND r.season = o.season - 1
  WINDOW five AS (
    PARTITION BY o.pitcher ORDER BY game_date_start, game_pk
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
  )
), parks AS (
  SELECT * FROM game_park_factors QUALIFY home_team = min(home_team) OVER (PARTITION BY game_pk)
)
SELECT
  h.game_pk, h.inning_topbot, h.game_date, h.team, h.pitcher, h.label,
  t.* EXCLUDE (
    game_pk, inning_topbot, game_date, team, label, obp_team, slg_team, k_rate_team, bb_rate_team
  ),
  f.* EXCLUDE (game_pk, pitcher, game_date_start),
  xera_rolling, run_factor, hr_factor, temperature, humidity, pressure, wind_speed, wind_dir
FROM halves h
JOIN team_lagged_offense t ON t.game_pk = h.game_pk AND t.inning_topbot = h.inning_topbot
LEFT JOIN pitcher_lagged_form f ON f.game_pk = h.game_pk AND f.pitcher = h.pitcher
LEFT JOIN known_xera x ON x.game_pk = h.game_pk AND x.pitcher = h.pitcher
JOIN parks p ON p.game_pk = h.game_pk
LEFT JOIN weather w
  ON w.game_date = h.game_date AND w.latitude = p.latitude AND w.longitude = p.longitude
