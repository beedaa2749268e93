SELECT
  game_pk,
  inning_topbot || '_1st' AS half_inning,
  count(*) AS n_pitches,
  coalesce(sum(runs), 0)::BIGINT AS runs_scored,
  (runs_scored > 0)::INT AS label,
  max(landed_at) AS last_landed_at
FROM (
  SELECT * FROM pitches
  QUALIFY row_number() OVER (PARTITION BY game_pk, pitch_seq ORDER BY landed_at DESC) = 1
)
WHERE inning = 1 AND inning_topbot IN ('Top', 'Bot')
GROUP BY game_pk, inning_topbot
