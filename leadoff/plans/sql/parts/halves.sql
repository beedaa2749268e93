-- uses: flagged_pitches
SELECT
  game_pk,
  inning_topbot,
  first(game_date ORDER BY pitch_seq, game_date) AS game_date,
  year(first(game_date ORDER BY pitch_seq, game_date))::INT AS season,
  first(home_team ORDER BY pitch_seq, home_team) AS home_team,
  first(away_team ORDER BY pitch_seq, away_team) AS away_team,
  first(bat_team ORDER BY pitch_seq, bat_team) AS team,
  first(pitcher ORDER BY pitch_seq, pitcher) FILTER (pitcher IS NOT NULL) AS pitcher,
  (inning_topbot = 'Bot')::INT AS is_home_team,
  coalesce(sum(runs), 0)::BIGINT AS summed_runs,
  (coalesce(sum(runs), 0) > 0)::INT AS label,
  coalesce(max(post_bat_score)::BIGINT - min(post_bat_score), 0) AS runs_1st,
  sum(is_hit)::BIGINT AS hits,
  sum(is_bb)::BIGINT AS walks,
  sum(is_k)::BIGINT AS strikeouts,
  sum(is_ab)::BIGINT AS abs,
  sum(is_pa)::BIGINT AS pa,
  sum(bases)::BIGINT AS total_bases
FROM flagged_pitches
WHERE inning = 1 AND inning_topbot IN ('Top', 'Bot')
GROUP BY game_pk, inning_topbot
