-- uses: listings
SELECT
  *,
  year(game_date)::INT AS season,
  home_probable_pitcher <> '' AND away_probable_pitcher <> '' AS has_starters
FROM (
  SELECT *, 'Top' AS inning_topbot, away_name AS team, home_probable_pitcher AS pitcher_name,
    0 AS is_home_team
  FROM listings
  UNION ALL
  SELECT *, 'Bot', home_name, away_probable_pitcher, 1 FROM listings
)
