SELECT
  month::DATE AS month_start,
  last_day(month) AS month_end,
  CASE WHEN count(game_pk) > 0 THEN 'loaded' ELSE 'empty' END AS status,
  count(game_pk) AS n_rows,
  count(DISTINCT game_pk) AS n_games,
  count(events) AS n_plate_appearances,
  min(game_date) AS first_date,
  max(game_date) AS last_date
FROM generate_series(DATE '2023-01-01', DATE '2025-05-01', INTERVAL 1 MONTH) months(month)
LEFT JOIN pitches ON date_trunc('month', game_date) = month
GROUP BY month
