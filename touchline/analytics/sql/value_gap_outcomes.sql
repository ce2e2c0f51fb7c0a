-- uses: valued_matches
SELECT season,
       len([edge FOR edge IN [0.25, 0.5, 1, 2, 4] IF edge <= home_value / away_value])::INTEGER AS gap_band,
       count(*) AS match_count,
       count(*) FILTER (home_team_goals > away_team_goals) AS home_wins,
       count(*) FILTER (home_team_goals = away_team_goals) AS draws,
       count(*) FILTER (home_team_goals < away_team_goals) AS away_wins,
       avg(home_team_xg) AS avg_home_xg, avg(away_team_xg) AS avg_away_xg
FROM valued_matches GROUP BY season, gap_band
