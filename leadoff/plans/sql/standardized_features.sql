-- uses: predictor_values
WITH learned AS (
  SELECT
    feature,
    avg(value) AS centre,
    CASE WHEN count(DISTINCT value) > 1 THEN stddev_pop(value) ELSE 1 END AS scale
  FROM predictor_values
  WHERE row_no <= 4 * n // 5
  GROUP BY feature
)
SELECT
  sample_id,
  CASE WHEN row_no <= 4 * n // 5 THEN 'train' ELSE 'test' END AS split,
  max(z) FILTER (feature = 'inning') AS inning,
  max(z) FILTER (feature = 'season') AS season,
  max(z) FILTER (feature = 'hits_allowed') AS hits_allowed,
  max(z) FILTER (feature = 'walks') AS walks,
  max(z) FILTER (feature = 'strikeouts') AS strikeouts,
  max(z) FILTER (feature = 'batters_faced') AS batters_faced,
  max(z) FILTER (feature = 'runs_allowed') AS runs_allowed,
  max(z) FILTER (feature = 'era_season') AS era_season,
  max(z) FILTER (feature = 'whip_season') AS whip_season,
  max(z) FILTER (feature = 'fip_season') AS fip_season,
  max(z) FILTER (feature = 'k_per9_season') AS k_per9_season,
  max(z) FILTER (feature = 'bb_per9_season') AS bb_per9_season,
  max(z) FILTER (feature = 'xfip_season') AS xfip_season,
  max(z) FILTER (feature = 'csw_pct_season') AS csw_pct_season,
  max(z) FILTER (feature = 'xera_season') AS xera_season,
  max(z) FILTER (feature = 'runs_rolling10_team') AS runs_rolling10_team,
  max(z) FILTER (feature = 'obp_team') AS obp_team,
  max(z) FILTER (feature = 'slg_team') AS slg_team,
  max(z) FILTER (feature = 'k_rate_team') AS k_rate_team,
  max(z) FILTER (feature = 'bb_rate_team') AS bb_rate_team,
  max(z) FILTER (feature = 'is_home_team') AS is_home_team
FROM (
  SELECT *, (value - centre) / scale AS z FROM predictor_values LEFT JOIN learned USING (feature)
)
GROUP BY ALL
