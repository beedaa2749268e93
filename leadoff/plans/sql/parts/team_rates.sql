-- uses: stat_answers
SELECT
  subject AS team_id,
  season,
  try_cast(stat ->> 'obp' AS DOUBLE) AS obp_team,
  try_cast(stat ->> 'slg' AS DOUBLE) AS slg_team,
  try_cast(coalesce(stat ->> 'strikeOuts', '0') AS DOUBLE) / appearances AS k_rate_team,
  try_cast(coalesce(stat ->> 'baseOnBalls', '0') AS DOUBLE) / appearances AS bb_rate_team
FROM (
  SELECT
    *,
    json_extract(splits, '$[0].stat') AS stat,
    CASE WHEN json_type(stat) = 'OBJECT'
      THEN nullif(try_cast(coalesce(stat ->> 'plateAppearances', '1') AS DOUBLE), 0)
    END AS appearances
  FROM stat_answers
  WHERE kind = 'team_season'
)
