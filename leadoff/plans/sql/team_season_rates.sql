-- uses: team_rates
SELECT * FROM team_rates
