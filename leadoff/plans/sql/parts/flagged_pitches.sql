SELECT
  *,
  CASE WHEN inning_topbot = 'Top' THEN away_team ELSE home_team END AS bat_team,
  coalesce(list_position(['single', 'double', 'triple', 'home_run'], events), 0) AS bases,
  (bases > 0)::INT AS is_hit,
  coalesce(events IN ('walk', 'hit_by_pitch'), false)::INT AS is_bb,
  coalesce(events = 'strikeout', false)::INT AS is_k,
  is_hit + is_k
    + coalesce(events IN ('field_out', 'force_out', 'grounded_into_double_play'), false)::INT
    AS is_ab,
  (events IS NOT NULL)::INT AS is_pa
FROM pitches
