-- uses: slate_features, predictor_values
SELECT
  feature,
  count(value) AS n_present,
  count(*) - count(value) AS n_missing,
  (avg(value) - centre) / coalesce(nullif(deviation, 0), 1) AS shift
FROM (
  SELECT * EXCLUDE (game_id, pitcher, team_id, inning, season, is_home_team, pitcher_te)
  FROM slate_features
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (inning_topbot))))
JOIN (
  SELECT feature, avg(value) AS centre, stddev_pop(value) AS deviation
  FROM predictor_values
  GROUP BY feature
) USING (feature)
GROUP BY feature, centre, deviation
