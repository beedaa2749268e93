-- uses: outings
SELECT
  * EXCLUDE (season),
  avg(hits_allowed) OVER recent AS hits_allowed_rolling3,
  avg(walks) OVER recent AS walks_rolling3,
  avg(strikeouts) OVER recent AS strikeouts_rolling3,
  avg(batters_faced) OVER recent AS batters_faced_rolling3,
  avg(runs_allowed) OVER recent AS runs_allowed_rolling3
FROM outings
WINDOW recent AS (PARTITION BY pitcher ORDER BY game_date_start, game_pk ROWS 2 PRECEDING)
