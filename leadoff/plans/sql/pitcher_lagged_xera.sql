-- uses: outings, provider_rates
SELECT
  game_pk, pitcher, game_date_start, season, xera_season,
  avg(xera_season) OVER five AS xera_rolling
FROM outings LEFT JOIN provider_rates USING (pitcher, season)
WINDOW
  five AS (
    PARTITION BY pitcher ORDER BY game_date_start, game_pk
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
  )
