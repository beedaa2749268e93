-- uses: graded
SELECT
  model_name,
  sum(actual)::BIGINT AS n_positive,
  sum(1 - actual)::BIGINT AS n_negative,
  (sum(mid_rank * actual) - sum(actual) * (sum(actual) + 1) / 2)
    / nullif(sum(actual) * sum(1 - actual), 0) AS roc_auc
FROM (
  SELECT
    *,
    rank() OVER (PARTITION BY model_name ORDER BY p_run)
      + (count(*) OVER (PARTITION BY model_name, p_run) - 1) / 2 AS mid_rank
  FROM graded
)
GROUP BY model_name
