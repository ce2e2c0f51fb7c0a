-- The next round with its squad values, and the snapshot that each row came from.
-- uses: next_round, squad_values
SELECT f.* EXCLUDE (entry_no),
       h.avg_squad_value AS home_team_avg_squad_value, a.avg_squad_value AS away_team_avg_squad_value
FROM next_round f
LEFT JOIN squad_values h ON h.season = f.season AND h.team = f.home_team
LEFT JOIN squad_values a ON a.season = f.season AND a.team = f.away_team
