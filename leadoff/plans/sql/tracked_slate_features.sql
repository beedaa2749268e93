-- uses: listed_halves, pitcher_names, team_name_resolution, outings, halves, provider_rates
WITH form AS (
  SELECT
    pitcher,
    avg(hits_allowed) AS hits_allowed,
    avg(walks) AS walks,
    avg(strikeouts) AS strikeouts,
    avg(batters_faced) AS batters_faced,
    avg(runs_allowed) AS runs_allowed
  FROM (
    SELECT * FROM outings
    WHERE season = 2025 AND game_date_start < DATE '2025-06-01'
    QUALIFY row_number() OVER (
      PARTITION BY pitcher ORDER BY game_date_start DESC, game_pk DESC
    ) <= 5
  )
  GROUP BY pitcher
), offense AS (
  SELECT
    team,
    avg(runs_1st) AS runs_rolling10_team,
    sum(hits + walks) / nullif(sum(pa), 0) AS obp_team,
    sum(total_bases) / nullif(sum(abs), 0) AS slg_team,
    sum(strikeouts) / nullif(sum(pa), 0) AS k_rate_team,
    sum(walks) / nullif(sum(pa), 0) AS bb_rate_team
  FROM (
    SELECT * FROM halves
    WHERE game_date < DATE '2025-06-01'
    QUALIFY row_number() OVER (
      PARTITION BY team ORDER BY game_date DESC, game_pk DESC, inning_topbot DESC
    ) <= 10
  )
  GROUP BY team
)
SELECT
  game_id, inning_topbot, n.pitcher, team_abbr, 1 AS inning, h.season,
  f.* EXCLUDE (pitcher),
  r.* EXCLUDE (pitcher, season),
  o.* EXCLUDE (team),
  is_home_team
FROM listed_halves h
JOIN pitcher_names n ON n.pitcher_name = h.pitcher_name AND n.pitcher IS NOT NULL
JOIN team_name_resolution ON team_name = h.team
LEFT JOIN form f ON f.pitcher = n.pitcher
LEFT JOIN provider_rates r ON r.pitcher = n.pitcher AND r.season = h.season - 1
LEFT JOIN offense o ON o.team = team_abbr
WHERE has_starters AND game_date = DATE '2025-06-01'
