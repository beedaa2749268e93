-- uses: outings
SELECT
  game_pk,
  pitcher,
  game_date_start,
  avg(hits_allowed) OVER five AS hits_allowed_rolling5,
  avg(walks) OVER five AS walks_rolling5,
  avg(strikeouts) OVER five AS strikeouts_rolling5,
  avg(batters_faced) OVER five AS batters_faced_rolling5,
  avg(runs_allowed) OVER five AS runs_allowed_rolling5,
  avg(hits_allowed) OVER three AS hits_allowed_rolling3,
  avg(walks) OVER three AS walks_rolling3,
  avg(strikeouts) OVER three AS strikeouts_rolling3,
  avg(batters_faced) OVER three AS batters_faced_rolling3,
  avg(runs_allowed) OVER three AS runs_allowed_rolling3,
  avg(strikeouts / nullif(batters_faced, 0)) OVER five AS k_pct,
  avg(walks / nullif(batters_faced, 0)) OVER five AS bb_pct
FROM outings
WINDOW
  five AS (
    PARTITION BY pitcher ORDER BY game_date_start, game_pk
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
  ),
  three AS (
    PARTITION BY pitcher ORDER BY game_date_start, game_pk
    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
  )
