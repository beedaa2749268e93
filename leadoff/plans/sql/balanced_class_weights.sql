SELECT
  sample_id,
  label,
  count(*) OVER (PARTITION BY label) AS n_class,
  n_class / count(*) OVER () AS class_share,
  count(*) OVER () / (2 * n_class) AS weight
FROM training_halves
