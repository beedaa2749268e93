-- uses: flagged_pitches
WITH builds AS (
  SELECT *, 'first' AS build
  FROM flagged_pitches WHERE landed_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'
  UNION ALL
  SELECT *, 'full' FROM flagged_pitches
), lines AS (
  SELECT
    build,
    game_pk,
    inning_topbot,
    first(bat_team ORDER BY pitch_seq, bat_team) AS team,
    first(game_date ORDER BY pitch_seq, game_date) AS game_date,
    sum(is_hit + is_bb) AS reached,
    sum(is_pa) AS appearances
  FROM builds
  WHERE inning = 1 AND inning_topbot IN ('Top', 'Bot')
  GROUP BY build, game_pk, inning_topbot
), form AS (
  SELECT
    * EXCLUDE (reached, appearances),
    count(*) OVER ten AS n_previous,
    coalesce(sum(reached) OVER ten, 0)::BIGINT AS on_base,
    coalesce(sum(appearances) OVER ten, 0)::BIGINT AS pa
  FROM lines
  WINDOW ten AS (
    PARTITION BY build, team ORDER BY game_date, game_pk, inning_topbot
    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
  )
)
SELECT
  b.* EXCLUDE (build),
  b.on_base / nullif(b.pa, 0) AS obp_team,
  CASE
    WHEN a.game_pk IS NULL THEN 'inserted'
    WHEN (a.team, a.game_date, a.n_previous, a.on_base, a.pa)
      <> (b.team, b.game_date, b.n_previous, b.on_base, b.pa) THEN 'updated'
    ELSE 'unchanged'
  END AS change_kind
FROM form b
LEFT JOIN form a
  ON a.build = 'first' AND a.game_pk = b.game_pk AND a.inning_topbot = b.inning_topbot
WHERE b.build = 'full'
