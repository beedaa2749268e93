SELECT
  kind,
  CASE WHEN kind = 'team_season' THEN team_id ELSE pitcher END AS subject,
  season,
  json_extract(try_cast(payload AS JSON), '$.stats[0].splits') AS splits
FROM stat_responses
WHERE subject IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, subject, season ORDER BY response_id DESC) = 1
