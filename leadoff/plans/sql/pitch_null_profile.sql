SELECT
  column_name,
  n_rows,
  n_rows - n_present AS n_missing,
  n_missing / nullif(n_rows, 0) AS missing_share,
  row_number() OVER (ORDER BY n_present, column_name)::INT AS missing_rank
FROM (
  SELECT count(*) AS n_rows, count(COLUMNS(*))
  FROM (
    SELECT * REPLACE (if(isnan(release_speed), NULL, release_speed) AS release_speed) FROM pitches
  )
)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (n_rows))))
