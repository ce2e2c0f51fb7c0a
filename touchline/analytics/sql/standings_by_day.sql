-- uses: team_matches
WITH days AS (
    SELECT DISTINCT league, season, game_datetime::DATE AS game_date FROM team_matches
), so_far AS (
    SELECT league, season, game_date, team, sum(counts)::BIGINT AS played,
           sum(counts * t.points)::BIGINT AS points,
           sum(counts * (t.goals_for - t.goals_against))::BIGINT AS goal_difference,
           sum(counts * t.goals_for)::BIGINT AS goals_for
    FROM (SELECT *, (game_datetime::DATE <= game_date)::INTEGER AS counts
          FROM days JOIN team_matches USING (league, season)) t
    GROUP BY league, season, game_date, team
)
SELECT *,
       rank() OVER (PARTITION BY league, season, game_date
                    ORDER BY points DESC, goal_difference DESC, goals_for DESC)::INTEGER AS table_rank,
       max(points) OVER (PARTITION BY league, season, game_date) - points AS points_behind
FROM so_far
