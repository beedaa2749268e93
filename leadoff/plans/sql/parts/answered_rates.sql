-- uses: stat_answers
SELECT
  subject AS pitcher,
  season,
  try_cast(json_extract_string(splits, '$[0].stat.era') AS DOUBLE) AS era_season,
  try_cast(json_extract_string(splits, '$[0].stat.whip') AS DOUBLE) AS whip_season,
  try_cast(json_extract_string(splits, '$[0].stat.strikeoutsPer9Inn') AS DOUBLE) AS k_per9_season,
  try_cast(json_extract_string(splits, '$[0].stat.walksPer9Inn') AS DOUBLE) AS bb_per9_season
FROM stat_answers
WHERE kind = 'pitcher_season'
