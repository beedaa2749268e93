WITH names AS (
  SELECT DISTINCT regexp_replace(
    lower(unnest([home_name, away_name])), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
  ) AS name
  FROM game_schedule
), terms AS (
  SELECT name AS term FROM names
  UNION
  SELECT unnest(regexp_split_to_array(name, '[\s\v\x85\pZ]+')) FROM names
)
SELECT term, count(team_id) OVER (PARTITION BY term) AS n_matches, team_id, team, team_abbr
FROM terms
LEFT JOIN teams ON contains(lower(team), term) OR contains(lower(team_abbr), term)
WHERE term <> ''
QUALIFY row_number() OVER (PARTITION BY term ORDER BY lower(team_abbr) <> term, team_id) = 1
