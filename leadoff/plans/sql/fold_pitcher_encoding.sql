-- uses: folds
SELECT
  sample_id, fold, pitcher, label,
  coalesce(seen, 0) AS n_seen,
  coalesce(own_mean, fold_mean) AS pitcher_te
FROM folds
JOIN (
  SELECT fold, avg(label) AS fold_mean FROM folds WHERE split = 'train' GROUP BY ALL
) USING (fold)
LEFT JOIN (
  SELECT fold, pitcher, count(*) AS seen, avg(label) AS own_mean
  FROM folds WHERE split = 'train' GROUP BY ALL
) USING (fold, pitcher)
WHERE split = 'test'
