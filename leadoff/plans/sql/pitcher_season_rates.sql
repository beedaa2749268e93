-- uses: answered_rates, provider_rates
SELECT
  pitcher, season, a.era_season, a.whip_season, fip_season, a.k_per9_season, a.bb_per9_season,
  xfip_season, csw_pct_season, xera_season
FROM answered_rates a LEFT JOIN provider_rates USING (pitcher, season)
