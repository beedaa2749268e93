-- uses: flagged_pitches
WITH days AS (
  SELECT
    bat_team AS team,
    game_date,
    inning_topbot || '_1st' AS half_inning,
    coalesce(max(post_bat_score)::BIGINT - min(post_bat_score), 0) AS runs_1st,
    sum(is_hit)::BIGINT AS hits,
    sum(is_bb)::BIGINT AS walks,
    sum(is_k)::BIGINT AS strikeouts,
    sum(is_ab)::BIGINT AS abs,
    sum(is_pa)::BIGINT AS pa,
    sum(bases)::BIGINT AS total_bases
  FROM flagged_pitches
  WHERE inning = 1 AND inning_topbot IN ('Top', 'Bot')
  GROUP BY bat_team, game_date, inning_topbot
)
SELECT
  *,
  avg(runs_1st) OVER recent AS runs_rolling10,
  sum(hits + walks) OVER recent / nullif(sum(pa) OVER recent, 0) AS obp,
  sum(total_bases) OVER recent / nullif(sum(abs) OVER recent, 0) AS slg,
  sum(strikeouts) OVER recent / nullif(sum(pa) OVER recent, 0) AS k_rate,
  sum(walks) OVER recent / nullif(sum(pa) OVER recent, 0) AS bb_rate
FROM days
WINDOW recent AS (PARTITION BY team ORDER BY game_date, half_inning ROWS 9 PRECEDING)
