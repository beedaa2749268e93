SELECT
  game_id,
  response_id,
  CASE WHEN json_type(inning, '$.away.runs') IN ('BIGINT', 'UBIGINT')
    THEN json_extract(inning, '$.away.runs')::BIGINT END AS away_runs,
  CASE WHEN json_type(inning, '$.home.runs') IN ('BIGINT', 'UBIGINT')
    THEN json_extract(inning, '$.home.runs')::BIGINT END AS home_runs
FROM (
  SELECT *, json_extract(try_cast(payload AS JSON), '$.innings[0]') AS inning
  FROM linescore_responses
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY response_id DESC) = 1
)
