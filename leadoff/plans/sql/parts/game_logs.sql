-- uses: stat_answers
SELECT
  subject AS pitcher,
  season,
  split_no::INT AS split_no,
  try_strptime(json_extract_string(game, '$.date'), '%Y-%m-%d')::DATE AS game_date,
  CASE WHEN json_type(game, '$.stat.hits') IN ('BIGINT', 'UBIGINT')
    THEN json_extract(game, '$.stat.hits')::BIGINT END AS hits_allowed,
  CASE WHEN json_type(game, '$.stat.baseOnBalls') IN ('BIGINT', 'UBIGINT')
    THEN json_extract(game, '$.stat.baseOnBalls')::BIGINT END AS walks,
  CASE WHEN json_type(game, '$.stat.strikeOuts') IN ('BIGINT', 'UBIGINT')
    THEN json_extract(game, '$.stat.strikeOuts')::BIGINT END AS strikeouts,
  CASE WHEN json_type(game, '$.stat.battersFaced') IN ('BIGINT', 'UBIGINT')
    THEN json_extract(game, '$.stat.battersFaced')::BIGINT END AS batters_faced,
  CASE WHEN json_type(game, '$.stat.runs') IN ('BIGINT', 'UBIGINT')
    THEN json_extract(game, '$.stat.runs')::BIGINT END AS runs_allowed
FROM (
  SELECT subject, season, unnest(games) AS game, generate_subscripts(games, 1) AS split_no
  FROM (SELECT *, json_extract(splits, '$[*]') AS games FROM stat_answers)
  WHERE kind = 'pitcher_game_log'
)
