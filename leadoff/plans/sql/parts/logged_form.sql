-- uses: listed_halves, pitcher_names, game_logs
SELECT
  game_id,
  game_date,
  inning_topbot,
  pitcher,
  count(split_no) AS n_games,
  avg(hits_allowed) AS hits_allowed,
  avg(walks) AS walks,
  avg(strikeouts) AS strikeouts,
  avg(batters_faced) AS batters_faced,
  avg(runs_allowed) AS runs_allowed
FROM (
  SELECT h.game_id, h.game_date, h.inning_topbot, n.pitcher, g.* EXCLUDE (pitcher, game_date)
  FROM listed_halves h
  JOIN pitcher_names n ON n.pitcher_name = h.pitcher_name AND n.pitcher IS NOT NULL
  LEFT JOIN game_logs g
    ON g.pitcher = n.pitcher AND g.season = h.season AND g.game_date < h.game_date
  QUALIFY row_number() OVER (
    PARTITION BY h.game_id, h.game_date, h.inning_topbot ORDER BY g.game_date DESC, split_no DESC
  ) <= 5
)
GROUP BY ALL
