-- uses: fixture_entries
SELECT snapshot_id, entry_no, competition, fetched_at, fixture_id, status, matchday, season,
       game_datetime, strftime(game_datetime, '%Y-%m-%d %H:%M:%S') AS game_datetime_text,
       coalesce(h.team, home_name) AS home_team, coalesce(a.team, away_name) AS away_team
FROM fixture_entries
LEFT JOIN team_aliases h ON h.feed = 'fixtures' AND h.raw_name = home_name
LEFT JOIN team_aliases a ON a.feed = 'fixtures' AND a.raw_name = away_name
