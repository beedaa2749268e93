-- uses: graded
SELECT DISTINCT
  model_name,
  dense_rank() OVER downwards AS point_no,
  p_run AS threshold,
  (sum(actual) OVER downwards)::BIGINT AS tp,
  (sum(1 - actual) OVER downwards)::BIGINT AS fp,
  tp / nullif(sum(actual) OVER (PARTITION BY model_name), 0) AS tpr,
  fp / nullif(sum(1 - actual) OVER (PARTITION BY model_name), 0) AS fpr
FROM graded
WINDOW downwards AS (PARTITION BY model_name ORDER BY p_run DESC)
