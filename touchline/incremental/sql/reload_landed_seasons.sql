-- uses: typed_results, latest_result_files
WITH stored AS (
    SELECT league, season_year, count(*) AS row_count,
           sum(coalesce(home_team_goals, 0) + coalesce(away_team_goals, 0))::BIGINT AS goals
    FROM typed_results GROUP BY ALL
), landed AS (
    SELECT league, season_year, file_id, count(*) AS row_count,
           sum(coalesce(home_team_goals, 0) + coalesce(away_team_goals, 0))::BIGINT AS goals
    FROM latest_result_files WHERE league IS NOT NULL AND season_year IS NOT NULL GROUP BY ALL
)
SELECT league, season_year, file_id, coalesce(s.row_count, 0) AS rows_before,
       coalesce(l.row_count, s.row_count) AS rows_after, coalesce(l.goals, s.goals) AS goals_after
FROM stored s FULL JOIN landed l USING (league, season_year)
