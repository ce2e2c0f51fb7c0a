-- uses: next_round, team_matches, squad_values_merged
WITH form AS (
    SELECT team, list_sum(list(points ORDER BY game_datetime DESC, match_id DESC)[:5])::BIGINT AS points
    FROM team_matches GROUP BY team
), records AS (
    SELECT team AS home_team, opponent AS away_team, count(*) AS met,
           count(*) FILTER (points = 3) AS won, count(*) FILTER (points = 0) AS lost
    FROM team_matches GROUP BY ALL
)
SELECT competition, entry_no, f.season, game_datetime, home_team, away_team,
       hf.points AS home_form_points, af.points AS away_form_points, coalesce(met, 0) AS meetings,
       coalesce(won, 0) AS home_team_wins, coalesce(lost, 0) AS away_team_wins,
       h.avg_squad_value AS home_team_avg_squad_value, a.avg_squad_value AS away_team_avg_squad_value
FROM next_round f LEFT JOIN records USING (home_team, away_team)
LEFT JOIN form hf ON hf.team = home_team
LEFT JOIN form af ON af.team = away_team
LEFT JOIN squad_values_merged h ON h.season = f.season AND h.team = home_team
LEFT JOIN squad_values_merged a ON a.season = f.season AND a.team = away_team
