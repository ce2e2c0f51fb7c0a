-- uses: valid_matches
SELECT ['league_season', 'league', 'season', 'all'][grouping(league, season) + 1] AS grain,
       league, season, count(*) AS match_count,
       count(*) FILTER (home_team_goals > away_team_goals) AS home_wins,
       count(*) FILTER (home_team_goals = away_team_goals) AS draws,
       count(*) FILTER (home_team_goals < away_team_goals) AS away_wins,
       count(*) FILTER (least(home_team_goals, away_team_goals) > 0) AS both_scored,
       count(*) FILTER (home_team_goals + away_team_goals >= 3) AS three_or_more,
       avg(home_team_goals) AS avg_home_goals, avg(away_team_goals) AS avg_away_goals,
       avg(home_team_xg) AS avg_home_xg, avg(away_team_xg) AS avg_away_xg
FROM valid_matches GROUP BY CUBE (league, season) HAVING count(*) > 0
