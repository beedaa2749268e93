SELECT
  * REPLACE (
    if(isnan(hits_allowed), NULL, hits_allowed) AS hits_allowed,
    if(isnan(walks), NULL, walks) AS walks,
    if(isnan(strikeouts), NULL, strikeouts) AS strikeouts,
    if(isnan(batters_faced), NULL, batters_faced) AS batters_faced,
    if(isnan(runs_allowed), NULL, runs_allowed) AS runs_allowed,
    if(isnan(era_season), NULL, era_season) AS era_season,
    if(isnan(whip_season), NULL, whip_season) AS whip_season,
    if(isnan(fip_season), NULL, fip_season) AS fip_season,
    if(isnan(k_per9_season), NULL, k_per9_season) AS k_per9_season,
    if(isnan(bb_per9_season), NULL, bb_per9_season) AS bb_per9_season,
    if(isnan(xfip_season), NULL, xfip_season) AS xfip_season,
    if(isnan(csw_pct_season), NULL, csw_pct_season) AS csw_pct_season,
    if(isnan(xera_season), NULL, xera_season) AS xera_season,
    if(isnan(runs_rolling10_team), NULL, runs_rolling10_team) AS runs_rolling10_team,
    if(isnan(obp_team), NULL, obp_team) AS obp_team,
    if(isnan(slg_team), NULL, slg_team) AS slg_team,
    if(isnan(k_rate_team), NULL, k_rate_team) AS k_rate_team,
    if(isnan(bb_rate_team), NULL, bb_rate_team) AS bb_rate_team
  ),
  row_number() OVER (ORDER BY game_date, game_pk, inning_topbot, sample_id) AS row_no,
  count(*) OVER () AS n
FROM training_halves
