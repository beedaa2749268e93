-- uses: halves, provider_rates
SELECT
  h.season,
  count(*) AS n_halves,
  sum(label)::BIGINT AS n_run,
  avg(label) AS run_share,
  count(h.pitcher) AS n_with_pitcher,
  count(key_fangraphs) AS n_mapped,
  count(r.pitcher) AS n_with_season,
  count(era_season + whip_season) AS n_with_key_rates,
  count(
    era_season + whip_season + fip_season + k_per9_season
    + bb_per9_season + xfip_season + csw_pct_season + xera_season
  ) AS n_with_all_rates
FROM halves h
LEFT JOIN players ON key_mlbam = h.pitcher
LEFT JOIN provider_rates r ON r.pitcher = h.pitcher AND r.season = h.season
GROUP BY h.season
