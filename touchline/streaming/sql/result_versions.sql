-- uses: configured_results
SELECT DISTINCT match_id, fetched_at, league, season, game_datetime, game_date, game_time,
       home_team, away_team, home_team_goals, away_team_goals, home_team_xg, away_team_xg
FROM configured_results
