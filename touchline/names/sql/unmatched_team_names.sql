-- uses: known_names, fixture_entries
WITH cells AS (
    SELECT 'stats' AS feed, unnest([home_team, away_team]) AS raw_name FROM match_stats
    UNION ALL SELECT 'valuations', current_club_name FROM player_valuations
    UNION ALL SELECT 'fixtures', unnest([home_name, away_name]) FROM fixture_entries
), counted AS (
    SELECT feed, raw_name, coalesce(a.team, raw_name) AS team, count(*) AS mentions
    FROM cells LEFT JOIN team_aliases a USING (feed, raw_name)
    WHERE raw_name IS NOT NULL GROUP BY ALL
)
SELECT *, raw_name IN (SELECT name FROM known_names) AS broken_by_alias
FROM counted WHERE team NOT IN (SELECT name FROM known_names)
