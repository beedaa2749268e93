-- uses: pitcher_names
SELECT * FROM pitcher_names
