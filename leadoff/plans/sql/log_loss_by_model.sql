-- uses: decisions
SELECT
  model_name,
  count(*) AS n_rows,
  count(*) FILTER (given = 0) AS n_certain_wrong,
  avg(loss) AS log_loss
FROM decisions
WHERE given IS NOT NULL
GROUP BY model_name
