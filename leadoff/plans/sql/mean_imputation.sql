-- uses: samples
SELECT
  sample_id,
  coalesce(hits_allowed, avg(hits_allowed) OVER ()) AS hits_allowed,
  coalesce(walks, avg(walks) OVER ()) AS walks,
  coalesce(strikeouts, avg(strikeouts) OVER ()) AS strikeouts,
  coalesce(batters_faced, avg(batters_faced) OVER ()) AS batters_faced,
  coalesce(runs_allowed, avg(runs_allowed) OVER ()) AS runs_allowed,
  coalesce(era_season, avg(era_season) OVER ()) AS era_season,
  coalesce(whip_season, avg(whip_season) OVER ()) AS whip_season,
  coalesce(fip_season, avg(fip_season) OVER ()) AS fip_season,
  coalesce(k_per9_season, avg(k_per9_season) OVER ()) AS k_per9_season,
  coalesce(bb_per9_season, avg(bb_per9_season) OVER ()) AS bb_per9_season,
  coalesce(xfip_season, avg(xfip_season) OVER ()) AS xfip_season,
  coalesce(csw_pct_season, avg(csw_pct_season) OVER ()) AS csw_pct_season,
  coalesce(xera_season, avg(xera_season) OVER ()) AS xera_season,
  coalesce(runs_rolling10_team, avg(runs_rolling10_team) OVER ()) AS runs_rolling10_team,
  coalesce(obp_team, avg(obp_team) OVER ()) AS obp_team,
  coalesce(slg_team, avg(slg_team) OVER ()) AS slg_team,
  coalesce(k_rate_team, avg(k_rate_team) OVER ()) AS k_rate_team,
  coalesce(bb_rate_team, avg(bb_rate_team) OVER ()) AS bb_rate_team,
  label
FROM samples
