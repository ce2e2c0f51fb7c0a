-- uses: team_peak_values
WITH squads AS (
    SELECT season, regexp_extract(season, '^-?\d+')::BIGINT AS start_year, team, list(player_id) AS players
    FROM team_peak_values GROUP BY season, team
)
SELECT s.season, s.team, len(s.players) AS squad_size,
       len(list_intersect(s.players, coalesce(p.players, []))) AS retained,
       squad_size - retained AS arrivals, coalesce(len(p.players), 0) - retained AS departures
FROM squads s LEFT JOIN squads p ON p.team = s.team AND p.start_year = s.start_year - 1
