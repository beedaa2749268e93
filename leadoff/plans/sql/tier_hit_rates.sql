-- uses: decisions
SELECT
  model_name,
  tier,
  count(*) AS n_rows,
  avg(p_run) AS mean_p_run,
  avg(actual) AS run_rate,
  avg((called = actual)::INT) AS hit_rate,
  count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS tier_share
FROM decisions
WHERE given IS NOT NULL
GROUP BY model_name, tier
