-- uses: flagged_pitches
SELECT
  game_pk, pitch_seq, landed_at, pitcher, events, year(game_date)::INT AS season, bat_team,
  CASE WHEN inning = 1 AND inning_topbot IN ('Top', 'Bot') THEN inning_topbot || '_1st' END
    AS half_inning,
  CASE WHEN pitcher IS NOT NULL THEN min(game_date) OVER (PARTITION BY game_pk, pitcher) END
    AS game_date_start,
  is_hit, is_bb, is_k, is_ab, is_pa, bases AS total_bases
FROM flagged_pitches
