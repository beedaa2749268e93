-- uses: listed_halves, logged_form, answered_rates, provider_rates, finished_games, team_rates
WITH clubs AS (
  SELECT team, min(team_id) AS team_id FROM teams GROUP BY team
), recent_runs AS (
  SELECT team_id, avg(runs) AS runs_rolling10_team
  FROM (
    SELECT * FROM finished_games
    WHERE game_date < DATE '2025-06-01'
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY game_date DESC, game_id DESC) <= 10
  )
  GROUP BY team_id
), encoded AS (
  SELECT pitcher, avg(label) AS mean_label FROM training_halves GROUP BY pitcher
)
SELECT
  game_id, inning_topbot, pitcher, team_id, 1::DOUBLE AS inning, season::DOUBLE AS season,
  hits_allowed, walks, strikeouts, batters_faced, runs_allowed,
  a.era_season, a.whip_season, fip_season, a.k_per9_season, a.bb_per9_season,
  xfip_season, csw_pct_season, xera_season,
  runs_rolling10_team, obp_team, slg_team, k_rate_team, bb_rate_team,
  is_home_team::DOUBLE AS is_home_team,
  coalesce(mean_label, (SELECT avg(label) FROM training_halves)) AS pitcher_te
FROM listed_halves
JOIN logged_form USING (game_id, game_date, inning_topbot)
LEFT JOIN clubs USING (team)
LEFT JOIN answered_rates a USING (pitcher, season)
LEFT JOIN provider_rates USING (pitcher, season)
LEFT JOIN recent_runs USING (team_id)
LEFT JOIN team_rates USING (team_id, season)
LEFT JOIN encoded USING (pitcher)
WHERE has_starters AND game_date = DATE '2025-06-01'
