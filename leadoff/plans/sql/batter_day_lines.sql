-- uses: batter_days
SELECT * FROM batter_days
