-- uses: team_matches
SELECT team AS team_a, opponent AS team_b, count(*) AS meetings,
       count(*) FILTER (points = 3) AS a_wins, count(*) FILTER (points = 1) AS draws,
       count(*) FILTER (points = 0) AS b_wins,
       sum(goals_for)::BIGINT AS a_goals, sum(goals_against)::BIGINT AS b_goals,
       max(game_datetime) AS last_meeting,
       last(CASE points WHEN 3 THEN team WHEN 0 THEN opponent END ORDER BY game_datetime, match_id)
           AS last_winner
FROM team_matches WHERE team < opponent GROUP BY team, opponent
