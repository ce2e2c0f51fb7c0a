-- uses: clean_results, clean_match_stats, squad_values
SELECT r.*, s.* EXCLUDE (game_date, home_team, away_team),
       h.avg_squad_value AS home_team_avg_squad_value, a.avg_squad_value AS away_team_avg_squad_value
FROM clean_results r
LEFT JOIN clean_match_stats s
    ON s.game_date = r.game_date
   AND s.home_team IS NOT DISTINCT FROM r.home_team AND s.away_team IS NOT DISTINCT FROM r.away_team
LEFT JOIN squad_values h ON h.season = r.season AND h.team = r.home_team
LEFT JOIN squad_values a ON a.season = r.season AND a.team = r.away_team
