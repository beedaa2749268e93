-- uses: outings
SELECT
  pitcher,
  season,
  count(*) AS n_games,
  arg_min(game_pk, age) AS last_game_pk,
  arg_min(game_date_start, age) AS last_game_date,
  avg(hits_allowed) AS hits_allowed,
  avg(walks) AS walks,
  avg(strikeouts) AS strikeouts,
  avg(batters_faced) AS batters_faced,
  avg(runs_allowed) AS runs_allowed
FROM (
  SELECT
    *,
    row_number() OVER (
      PARTITION BY pitcher, season ORDER BY game_date_start DESC, game_pk DESC
    ) AS age
  FROM outings
)
WHERE age <= 5
GROUP BY pitcher, season
