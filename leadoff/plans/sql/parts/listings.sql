SELECT DISTINCT * FROM game_schedule
