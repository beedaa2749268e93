-- uses: flagged_pitches
SELECT
  game_pk,
  pitcher,
  min(game_date) AS game_date_start,
  year(min(game_date))::INT AS season,
  sum(is_hit)::BIGINT AS hits_allowed,
  sum(is_bb)::BIGINT AS walks,
  sum(is_k)::BIGINT AS strikeouts,
  count(DISTINCT batter) AS batters_faced,
  coalesce(max(post_bat_score)::BIGINT - min(post_bat_score), 0) AS runs_allowed
FROM flagged_pitches
WHERE pitcher IS NOT NULL
GROUP BY game_pk, pitcher
