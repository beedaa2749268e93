-- uses: samples
SELECT
  fold::INT AS fold,
  sample_id,
  row_no,
  pitcher,
  label,
  CASE WHEN row_no <= n - (5 - fold) * (n // 6) THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, unnest(range(5)) AS fold FROM samples)
WHERE n >= 6 AND row_no <= n - (4 - fold) * (n // 6)
