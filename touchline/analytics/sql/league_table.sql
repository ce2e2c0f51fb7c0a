-- uses: team_matches
SELECT *, rank() OVER (PARTITION BY league, season
                       ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)::INTEGER
              AS table_rank
FROM (
    SELECT league, season, team, count(*) AS played,
           count(*) FILTER (t.goals_for > t.goals_against) AS won,
           count(*) FILTER (t.goals_for = t.goals_against) AS drawn,
           count(*) FILTER (t.goals_for < t.goals_against) AS lost,
           sum(t.goals_for)::BIGINT AS goals_for, sum(t.goals_against)::BIGINT AS goals_against,
           sum(t.points)::BIGINT AS points, sum(t.xg_for) AS xg_for, sum(t.xg_against) AS xg_against
    FROM team_matches t GROUP BY league, season, team
)
