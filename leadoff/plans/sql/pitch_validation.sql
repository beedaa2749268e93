SELECT
  game_pk,
  pitch_seq,
  game_date,
  landed_at,
  concat_ws(
    ',',
    CASE WHEN inning IS NULL OR inning < 1 THEN 'inning' END,
    CASE WHEN inning_topbot IS NULL OR inning_topbot NOT IN ('Top', 'Bot') THEN 'half' END,
    CASE WHEN pitcher IS NULL THEN 'pitcher' END,
    CASE WHEN batter IS NULL THEN 'batter' END,
    CASE WHEN runs IS NULL OR runs < 0 THEN 'runs' END,
    CASE WHEN post_bat_score IS NULL OR post_bat_score < 0 THEN 'score' END
  ) AS reasons
FROM pitches
WHERE reasons <> ''
