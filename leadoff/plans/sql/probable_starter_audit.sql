-- uses: halves, pitcher_names
SELECT
  game_pk, h.inning_topbot, h.game_date, h.pitcher AS starter, l.pitcher_name, n.pitcher AS probable,
  CASE
    WHEN l.game_id IS NULL THEN 'unlisted'
    WHEN coalesce(l.pitcher_name, '') = '' THEN 'unnamed'
    WHEN n.pitcher IS NULL THEN 'unresolved'
    WHEN h.pitcher IS NULL THEN 'no_starter'
    WHEN n.pitcher = h.pitcher THEN 'match'
    WHEN lower(started.name_first) = lower(named.name_first)
      AND lower(started.name_last) = lower(named.name_last) THEN 'namesake'
    ELSE 'other_pitcher'
  END AS verdict
FROM halves h
LEFT JOIN listed_halves l
  ON l.game_id = game_pk AND l.game_date = h.game_date AND l.inning_topbot = h.inning_topbot
LEFT JOIN pitcher_names n ON n.pitcher_name = l.pitcher_name
LEFT JOIN players started ON started.key_mlbam = h.pitcher
LEFT JOIN players named ON named.key_mlbam = n.pitcher
