-- uses: club_squad_values
SELECT season, team, avg_squad_value FROM club_squad_values
