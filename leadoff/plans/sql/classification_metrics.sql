-- uses: decisions
SELECT
  model_name,
  count(*) FILTER (called = 1 AND actual = 1) AS tp,
  count(*) FILTER (called = 1 AND actual = 0) AS fp,
  count(*) FILTER (called = 0 AND actual = 1) AS fn,
  count(*) FILTER (called = 0 AND actual = 0) AS tn,
  avg((called = actual)::INT) AS accuracy,
  coalesce(sum(called * actual) / nullif(sum(called), 0), 0) AS precision,
  coalesce(sum(called * actual) / nullif(sum(actual), 0), 0) AS recall,
  coalesce(2 * sum(called * actual) / nullif(sum(called + actual), 0), 0) AS f1
FROM decisions
WHERE given IS NOT NULL
GROUP BY model_name
