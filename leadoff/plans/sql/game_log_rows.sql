-- uses: game_logs
SELECT * FROM game_logs
