-- uses: listed_halves
WITH names AS (
  SELECT team AS team_name, count(*) AS n_listings FROM listed_halves GROUP BY team
), candidates AS (
  SELECT
    *,
    CASE
      WHEN team_id IS NULL THEN 4 WHEN team_name = team THEN 1 WHEN team_name = team_abbr THEN 2
      ELSE 3
    END AS rule
  FROM names
  LEFT JOIN teams ON lower(regexp_replace(team_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) IN (
    lower(regexp_replace(team, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
    lower(regexp_replace(team_abbr, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
  )
)
SELECT
  team_name, ['name', 'abbr', 'search', 'unknown'][rule] AS matched_by, team_abbr, team_id,
  n_listings
FROM candidates
QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY rule, team_id) = 1
