SELECT
  pitcher,
  year(game_date)::INT AS season,
  CASE
    WHEN key_mlbam IS NULL THEN 'not_registered'
    WHEN key_fangraphs IS NULL THEN 'no_provider_id'
    ELSE 'no_season_row'
  END AS reason,
  count(DISTINCT game_pk) AS n_games,
  max(game_date) AS last_date
FROM pitches LEFT JOIN players ON key_mlbam = pitcher
WHERE inning = 1 AND pitcher IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM pitcher_seasons s WHERE s.idfg = key_fangraphs AND s.season = year(game_date)
)
GROUP BY ALL
