SELECT DISTINCT
  key_mlbam AS pitcher,
  season,
  if(isnan(era), NULL, era) AS era_season,
  if(isnan(whip), NULL, whip) AS whip_season,
  if(isnan(fip), NULL, fip) AS fip_season,
  if(isnan(k_per9), NULL, k_per9) AS k_per9_season,
  if(isnan(bb_per9), NULL, bb_per9) AS bb_per9_season,
  if(isnan(xfip), NULL, xfip) AS xfip_season,
  if(isnan(csw_pct), NULL, csw_pct) AS csw_pct_season,
  if(isnan(xera), NULL, xera) AS xera_season
FROM players JOIN pitcher_seasons ON key_fangraphs = idfg
