SELECT
  idfg,
  season,
  if(isnan(era), NULL, era) AS era,
  if(isnan(whip), NULL, whip) AS whip,
  if(isnan(fip), NULL, fip) AS fip,
  if(isnan(k_per9), NULL, k_per9) AS k_per9,
  if(isnan(bb_per9), NULL, bb_per9) AS bb_per9,
  if(isnan(xfip), NULL, xfip) AS xfip,
  if(isnan(csw_pct), NULL, csw_pct) AS csw_pct,
  if(isnan(xera), NULL, xera) AS xera
FROM pitcher_seasons
WHERE season BETWEEN 2023 AND 2025
