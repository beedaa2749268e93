-- uses: outings, game_logs
WITH tracked AS (
  SELECT
    pitcher,
    season,
    count(*) AS n_tracked,
    avg(hits_allowed) AS tracked_hits_allowed,
    avg(walks) AS tracked_walks,
    avg(strikeouts) AS tracked_strikeouts,
    avg(batters_faced) AS tracked_batters_faced,
    avg(runs_allowed) AS tracked_runs_allowed
  FROM outings
  GROUP BY ALL
), logged AS (
  SELECT
    pitcher,
    season,
    count(*) AS n_logged,
    avg(hits_allowed) AS logged_hits_allowed,
    avg(walks) AS logged_walks,
    avg(strikeouts) AS logged_strikeouts,
    avg(batters_faced) AS logged_batters_faced,
    avg(runs_allowed) AS logged_runs_allowed
  FROM game_logs
  GROUP BY ALL
)
SELECT pitcher, season, n_tracked, n_logged, COLUMNS('^tracked_'), COLUMNS('^logged_')
FROM tracked JOIN logged USING (pitcher, season)
