-- uses: match_data
WITH matches AS (
    SELECT season = max(season) OVER () AS is_current,
           coalesce(home_team_goals, 0)::BIGINT + coalesce(away_team_goals, 0) AS goals
    FROM match_data
)
SELECT attempt, write_mode, written IS NOT NULL AS succeeded,
       count(*) FILTER (is_current = written) AS written_rows,
       count(goals) AS stored_rows, coalesce(sum(goals), 0)::BIGINT AS stored_goals
FROM (VALUES (1, 'replace', true, [true]), (2, 'replace', NULL, [true]),
             (3, 'replace', false, [false]), (4, 'append', NULL, [false]),
             (5, 'append', true, [false, true])) AS attempts(attempt, write_mode, written, stored)
LEFT JOIN matches ON list_contains(stored, is_current)
GROUP BY attempt, write_mode, written
