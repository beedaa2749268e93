-- uses: samples
SELECT sample_id, row_no, n, feature, value
FROM (
  SELECT * REPLACE (
    inning::DOUBLE AS inning, season::DOUBLE AS season, is_home_team::DOUBLE AS is_home_team
  )
  FROM samples
)
UNPIVOT INCLUDE NULLS (value FOR feature IN (
  inning, season, hits_allowed, walks, strikeouts, batters_faced, runs_allowed, era_season,
  whip_season, fip_season, k_per9_season, bb_per9_season, xfip_season, csw_pct_season,
  xera_season, runs_rolling10_team, obp_team, slg_team, k_rate_team, bb_rate_team, is_home_team
))
