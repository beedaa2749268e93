-- uses: halves
SELECT
  game_pk,
  inning_topbot,
  team,
  game_date,
  avg(runs_1st) OVER ten AS runs_rolling,
  avg(hits) OVER ten AS hits_rolling,
  avg(walks) OVER ten AS walks_rolling,
  avg(total_bases) OVER ten AS tb_rolling,
  avg(pa) OVER ten AS pa_rolling,
  avg(abs) OVER ten AS ab_rolling,
  avg(strikeouts) OVER ten AS k_rolling,
  avg(runs_1st) OVER seven AS runs_rolling7,
  avg(hits) OVER seven AS hits_rolling7,
  avg(walks) OVER seven AS walks_rolling7,
  avg(total_bases) OVER seven AS tb_rolling7,
  avg(pa) OVER seven AS pa_rolling7,
  avg(abs) OVER seven AS ab_rolling7,
  avg(strikeouts) OVER seven AS k_rolling7,
  (hits_rolling + walks_rolling) / nullif(pa_rolling, 0) AS obp_team,
  tb_rolling / nullif(ab_rolling, 0) AS slg_team,
  k_rolling / nullif(pa_rolling, 0) AS k_rate_team,
  walks_rolling / nullif(pa_rolling, 0) AS bb_rate_team,
  (tb_rolling - hits_rolling) / nullif(ab_rolling, 0) AS iso_team,
  obp_team + slg_team AS ops_team,
  ops_team / 2 AS woba_team,
  label
FROM halves
WINDOW
  ten AS (
    PARTITION BY team ORDER BY game_date, game_pk, inning_topbot
    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
  ),
  seven AS (
    PARTITION BY team ORDER BY game_date, game_pk, inning_topbot
    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
  )
