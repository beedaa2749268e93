-- uses: areas
SELECT * FROM areas
