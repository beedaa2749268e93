SELECT * REPLACE (
  nullif(inning_topbot, '') AS inning_topbot,
  nullif(home_team, '') AS home_team,
  nullif(away_team, '') AS away_team,
  nullif(events, '') AS events,
  nullif(pitch_type, '') AS pitch_type,
  nullif(des, '') AS des,
  if(isnan(release_speed), NULL, release_speed) AS release_speed
)
FROM pitches
