-- uses: batter_days
SELECT
  batter,
  game_date,
  sum(hits) OVER recent / nullif(sum(abs) OVER recent, 0) AS avg,
  sum(hits + walks) OVER recent / nullif(sum(pa) OVER recent, 0) AS obp,
  sum(total_bases) OVER recent / nullif(sum(abs) OVER recent, 0) AS slg,
  sum(strikeouts) OVER recent / nullif(sum(pa) OVER recent, 0) AS k_rate,
  sum(walks) OVER recent / nullif(sum(pa) OVER recent, 0) AS bb_rate,
  (sum(pa) OVER recent)::BIGINT AS rolling_pa
FROM batter_days
WINDOW recent AS (PARTITION BY batter ORDER BY game_date ROWS 4 PRECEDING)
