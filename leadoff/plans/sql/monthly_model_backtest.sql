-- uses: decisions
SELECT
  model_name,
  month_start,
  count(*) AS n_rows,
  avg((called = actual)::INT) AS accuracy,
  (sum(mid_rank * actual) - sum(actual) * (sum(actual) + 1) / 2)
    / nullif(sum(actual) * sum(1 - actual), 0) AS roc_auc,
  coalesce(2 * sum(called * actual) / nullif(sum(called + actual), 0), 0) AS f1,
  coalesce(sum(called * actual) / nullif(sum(called), 0), 0) AS precision,
  coalesce(sum(called * actual) / nullif(sum(actual), 0), 0) AS recall,
  avg(loss) AS log_loss
FROM (
  SELECT
    *,
    date_trunc('month', game_date)::DATE AS month_start,
    rank() OVER (PARTITION BY model_name, month_start ORDER BY p_run)
      + (count(*) OVER (PARTITION BY model_name, month_start, p_run) - 1) / 2 AS mid_rank
  FROM decisions
  WHERE given IS NOT NULL
)
GROUP BY model_name, month_start
