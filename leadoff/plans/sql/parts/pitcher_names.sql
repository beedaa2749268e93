-- uses: listed_halves
SELECT pitcher_name, min(key_mlbam) AS pitcher, count(key_mlbam) AS n_matches
FROM (
  SELECT DISTINCT pitcher_name, regexp_extract_all(lower(pitcher_name), '[^\s\pZ]+') AS words
  FROM listed_halves
  WHERE pitcher_name <> ''
)
LEFT JOIN players
  ON len(words) > 1
  AND lower(name_last) = words[-1]
  AND lower(name_first) = array_to_string(words[:-2], ' ')
GROUP BY pitcher_name
