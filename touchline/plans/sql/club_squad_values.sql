-- The squad value per season and club name, beside the club's team name.
-- uses: top_squad_players
SELECT season, current_club_name, coalesce(a.team, current_club_name) AS team,
       CASE WHEN bool_and(peak_value IS NOT NULL) THEN avg(peak_value) END AS avg_squad_value
FROM top_squad_players
LEFT JOIN team_aliases a ON a.feed = 'valuations' AND a.raw_name = current_club_name
GROUP BY season, current_club_name, a.team
