-- uses: samples
WITH kept AS (
  SELECT
    sample_id, inning, pitcher, season, hits_allowed, walks, strikeouts, batters_faced,
    runs_allowed, era_season, whip_season, fip_season, k_per9_season, bb_per9_season,
    xfip_season, csw_pct_season, xera_season, runs_rolling10_team, obp_team, slg_team,
    k_rate_team, bb_rate_team, is_home_team, label
  FROM samples
  WHERE era_season + whip_season + obp_team + slg_team + runs_rolling10_team IS NOT NULL
)
SELECT *, sample_id IN (SELECT sample_id FROM kept WHERE COLUMNS(*) IS NOT NULL) AS is_complete
FROM kept
