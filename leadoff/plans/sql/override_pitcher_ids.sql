-- uses: listed_halves
SELECT game_id, game_date, inning_topbot, pitcher_name, pitcher_key, min(pitcher) AS pitcher
FROM listed_halves
JOIN id_overrides
  ON pitcher_key = lower(regexp_replace(pitcher_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
GROUP BY ALL
