-- The valid matches in which both sides have a squad value above 0.
-- uses: valid_matches, squad_values_merged
SELECT m.*, h.avg_squad_value AS home_value, a.avg_squad_value AS away_value
FROM valid_matches m
JOIN squad_values_merged h ON h.season = m.season AND h.team = m.home_team AND h.avg_squad_value > 0
JOIN squad_values_merged a ON a.season = m.season AND a.team = m.away_team AND a.avg_squad_value > 0
