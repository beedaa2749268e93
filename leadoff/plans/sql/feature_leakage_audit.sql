-- uses: training_table_build, training_table_point_in_time
WITH measured AS (
  UNPIVOT (
    SELECT * EXCLUDE (game_date, team, inning, pitcher, season, is_home_team)
    FROM (
      SELECT true AS is_original, * FROM training_table_build
      UNION ALL BY NAME
      SELECT false AS is_original, * FROM training_table_point_in_time
    )
    QUALIFY count(*) OVER (PARTITION BY game_pk, inning_topbot) = 2
  )
  ON COLUMNS(* EXCLUDE (is_original, game_pk, inning_topbot, label)) INTO NAME feature VALUE measure
), ranked AS (
  SELECT
    *,
    count(DISTINCT rounded) OVER (PARTITION BY feature, game_pk, inning_topbot) = 2 AS changed,
    rank() OVER (PARTITION BY feature, is_original ORDER BY rounded)
      + (count(*) OVER (PARTITION BY feature, is_original, rounded) - 1) / 2 AS mid_rank
  FROM (SELECT *, round(measure, 9) AS rounded FROM measured)
), by_view AS (
  SELECT
    feature, is_original, count(*) AS n_rows, count(*) FILTER (changed) AS n_changed,
    (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
      / nullif(sum(label) * sum(1 - label), 0) AS area
  FROM ranked
  GROUP BY feature, is_original
)
SELECT
  feature, n_rows, n_changed,
  max(area) FILTER (is_original) AS auc_original,
  max(area) FILTER (NOT is_original) AS auc_point_in_time
FROM by_view
GROUP BY feature, n_rows, n_changed
