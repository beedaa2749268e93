-- uses: halves
SELECT
  game_pk, inning_topbot, team, game_date, runs_1st, hits, walks, strikeouts, abs, pa, total_bases
FROM halves
