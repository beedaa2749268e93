-- uses: samples
WITH taken AS (
  SELECT * FROM samples
  QUALIFY sample_id = min(sample_id) OVER (PARTITION BY game_pk, inning_topbot)
)
SELECT
  t.game_pk,
  t.game_date,
  t.inning::DOUBLE AS top_inning,
  t.season::DOUBLE AS top_season,
  t.hits_allowed::DOUBLE AS top_hits_allowed,
  t.walks::DOUBLE AS top_walks,
  t.strikeouts::DOUBLE AS top_strikeouts,
  t.batters_faced::DOUBLE AS top_batters_faced,
  t.runs_allowed::DOUBLE AS top_runs_allowed,
  t.era_season::DOUBLE AS top_era_season,
  t.whip_season::DOUBLE AS top_whip_season,
  t.fip_season::DOUBLE AS top_fip_season,
  t.k_per9_season::DOUBLE AS top_k_per9_season,
  t.bb_per9_season::DOUBLE AS top_bb_per9_season,
  t.xfip_season::DOUBLE AS top_xfip_season,
  t.csw_pct_season::DOUBLE AS top_csw_pct_season,
  t.xera_season::DOUBLE AS top_xera_season,
  t.runs_rolling10_team::DOUBLE AS top_runs_rolling10_team,
  t.obp_team::DOUBLE AS top_obp_team,
  t.slg_team::DOUBLE AS top_slg_team,
  t.k_rate_team::DOUBLE AS top_k_rate_team,
  t.bb_rate_team::DOUBLE AS top_bb_rate_team,
  t.is_home_team::DOUBLE AS top_is_home_team,
  b.inning::DOUBLE AS bot_inning,
  b.season::DOUBLE AS bot_season,
  b.hits_allowed::DOUBLE AS bot_hits_allowed,
  b.walks::DOUBLE AS bot_walks,
  b.strikeouts::DOUBLE AS bot_strikeouts,
  b.batters_faced::DOUBLE AS bot_batters_faced,
  b.runs_allowed::DOUBLE AS bot_runs_allowed,
  b.era_season::DOUBLE AS bot_era_season,
  b.whip_season::DOUBLE AS bot_whip_season,
  b.fip_season::DOUBLE AS bot_fip_season,
  b.k_per9_season::DOUBLE AS bot_k_per9_season,
  b.bb_per9_season::DOUBLE AS bot_bb_per9_season,
  b.xfip_season::DOUBLE AS bot_xfip_season,
  b.csw_pct_season::DOUBLE AS bot_csw_pct_season,
  b.xera_season::DOUBLE AS bot_xera_season,
  b.runs_rolling10_team::DOUBLE AS bot_runs_rolling10_team,
  b.obp_team::DOUBLE AS bot_obp_team,
  b.slg_team::DOUBLE AS bot_slg_team,
  b.k_rate_team::DOUBLE AS bot_k_rate_team,
  b.bb_rate_team::DOUBLE AS bot_bb_rate_team,
  b.is_home_team::DOUBLE AS bot_is_home_team,
  (t.label = 1 OR b.label = 1)::INT AS label
FROM taken t
JOIN taken b ON b.game_pk = t.game_pk AND t.inning_topbot = 'Top' AND b.inning_topbot = 'Bot'
