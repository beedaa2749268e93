-- uses: flagged_pitches
SELECT
  batter,
  game_date,
  sum(is_hit)::BIGINT AS hits,
  sum(is_bb)::BIGINT AS walks,
  sum(is_k)::BIGINT AS strikeouts,
  sum(is_ab)::BIGINT AS abs,
  sum(is_pa)::BIGINT AS pa,
  sum(bases)::BIGINT AS total_bases
FROM flagged_pitches
WHERE batter IS NOT NULL
GROUP BY batter, game_date
