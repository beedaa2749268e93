-- uses: samples, predictor_values
SELECT
  sample_id,
  coalesce(inning, 0)::DOUBLE AS inning,
  coalesce(season, 0)::DOUBLE AS season,
  coalesce(hits_allowed, 0)::DOUBLE AS hits_allowed,
  coalesce(walks, 0)::DOUBLE AS walks,
  coalesce(strikeouts, 0)::DOUBLE AS strikeouts,
  coalesce(batters_faced, 0)::DOUBLE AS batters_faced,
  coalesce(runs_allowed, 0)::DOUBLE AS runs_allowed,
  coalesce(era_season, 0)::DOUBLE AS era_season,
  coalesce(whip_season, 0)::DOUBLE AS whip_season,
  coalesce(fip_season, 0)::DOUBLE AS fip_season,
  coalesce(k_per9_season, 0)::DOUBLE AS k_per9_season,
  coalesce(bb_per9_season, 0)::DOUBLE AS bb_per9_season,
  coalesce(xfip_season, 0)::DOUBLE AS xfip_season,
  coalesce(csw_pct_season, 0)::DOUBLE AS csw_pct_season,
  coalesce(xera_season, 0)::DOUBLE AS xera_season,
  coalesce(runs_rolling10_team, 0)::DOUBLE AS runs_rolling10_team,
  coalesce(obp_team, 0)::DOUBLE AS obp_team,
  coalesce(slg_team, 0)::DOUBLE AS slg_team,
  coalesce(k_rate_team, 0)::DOUBLE AS k_rate_team,
  coalesce(bb_rate_team, 0)::DOUBLE AS bb_rate_team,
  coalesce(is_home_team, 0)::DOUBLE AS is_home_team,
  0::DOUBLE AS pitcher_te,
  label,
  n_filled
FROM samples
JOIN (
  SELECT sample_id, (count(*) - count(value))::INT AS n_filled FROM predictor_values GROUP BY ALL
) USING (sample_id)
