-- Each player's season peak per team, with the team's spellings merged.
-- uses: player_peak_values
SELECT season, coalesce(a.team, current_club_name) AS team, player_id, max(peak_value) AS peak_value
FROM player_peak_values
LEFT JOIN team_aliases a ON a.feed = 'valuations' AND a.raw_name = current_club_name
GROUP BY ALL
