-- uses: team_peak_values
SELECT season, team, count(*) AS valued_players, list_avg(max(peak_value, 23)) AS avg_squad_value
FROM team_peak_values WHERE peak_value IS NOT NULL GROUP BY season, team
