-- Every typed statistics row, with its names as written and as aliased.
-- uses: typed_stats
SELECT s.*, coalesce(h.team, s.home_team) AS home_alias, coalesce(a.team, s.away_team) AS away_alias
FROM typed_stats s
LEFT JOIN team_aliases h ON h.feed = 'stats' AND h.raw_name = s.home_team
LEFT JOIN team_aliases a ON a.feed = 'stats' AND a.raw_name = s.away_team
