-- uses: decisions
SELECT
  model_name,
  game_date,
  count(*) AS n_rows,
  count(given) AS n_graded,
  count(given) FILTER (called = actual) AS n_correct,
  n_correct / nullif(n_graded, 0) AS accuracy,
  avg(loss) AS log_loss
FROM decisions
GROUP BY model_name, game_date
