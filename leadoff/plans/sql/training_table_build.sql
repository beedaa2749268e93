-- uses: halves, outings, provider_rates
WITH form AS (
  SELECT
    game_pk,
    pitcher,
    hits_allowed::DOUBLE AS hits_allowed,
    walks::DOUBLE AS walks,
    strikeouts::DOUBLE AS strikeouts,
    batters_faced::DOUBLE AS batters_faced,
    runs_allowed::DOUBLE AS runs_allowed
  FROM outings
), offense AS (
  SELECT
    *,
    avg(runs_1st) OVER recent AS runs_rolling10_team,
    sum(hits + walks) OVER recent / nullif(sum(pa) OVER recent, 0) AS obp_team,
    sum(total_bases) OVER recent / nullif(sum(abs) OVER recent, 0) AS slg_team,
    sum(strikeouts) OVER recent / nullif(sum(pa) OVER recent, 0) AS k_rate_team,
    sum(walks) OVER recent / nullif(sum(pa) OVER recent, 0) AS bb_rate_team
  FROM halves
  WINDOW recent AS (PARTITION BY team ORDER BY game_date, game_pk, inning_topbot ROWS 9 PRECEDING)
)
SELECT *
FROM (
  SELECT
    h.game_pk, inning_topbot, game_date, team, 1 AS inning, h.pitcher, h.season,
    f.* EXCLUDE (game_pk, pitcher),
    r.* EXCLUDE (pitcher, season),
    runs_rolling10_team, obp_team, slg_team, k_rate_team, bb_rate_team, is_home_team, label
  FROM offense h
  JOIN form f ON f.game_pk = h.game_pk AND f.pitcher = h.pitcher
  JOIN provider_rates r ON r.pitcher = h.pitcher AND r.season = h.season
)
WHERE COLUMNS(*) IS NOT NULL
