-- uses: predictor_values
SELECT
  feature,
  count(value) AS n_present,
  count(*) - count(value) AS n_missing,
  avg(value) AS mean_value,
  row_number() OVER (ORDER BY avg(value) NULLS LAST, feature)::INT AS mean_rank
FROM predictor_values
GROUP BY feature
