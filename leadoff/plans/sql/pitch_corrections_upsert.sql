SELECT *
FROM pitches
QUALIFY row_number() OVER (PARTITION BY game_pk, pitch_seq ORDER BY landed_at DESC) = 1
