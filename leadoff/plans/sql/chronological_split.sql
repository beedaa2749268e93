-- uses: samples
SELECT
  sample_id, game_date, label, row_no,
  CASE WHEN row_no <= 4 * n // 5 THEN 'train' ELSE 'test' END AS split
FROM samples
