-- uses: valid_matches, team_matches
WITH members AS (
    SELECT league, season, team FROM team_matches t
    WHERE start_year < (SELECT max(start_year) FROM team_matches later WHERE later.league = t.league)
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT h.league, h.season, h.team AS home_team, a.team AS away_team, count(match_id) AS match_count
FROM members h
JOIN members a ON a.league = h.league AND a.season = h.season AND a.team <> h.team
LEFT JOIN valid_matches m
    ON m.league = h.league AND m.season = h.season AND m.home_team = h.team AND m.away_team = a.team
GROUP BY h.league, h.season, h.team, a.team HAVING count(match_id) <> 1
