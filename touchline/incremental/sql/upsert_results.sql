-- uses: typed_results, read_result_files
WITH stored AS (
    SELECT match_id, fetched_at,
           struct_pack(league, season_year, game_datetime, home_team, away_team,
                       home_team_goals, away_team_goals, home_team_xg, away_team_xg) AS content
    FROM typed_results
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1
), incoming AS (
    SELECT match_id, fetched_at,
           struct_pack(league, season_year, game_datetime, home_team, away_team,
                       home_team_goals, away_team_goals, home_team_xg, away_team_xg) AS content
    FROM read_result_files JOIN (SELECT file_id, fetched_at FROM landed_files) USING (file_id)
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id
        ORDER BY fetched_at DESC, file_id DESC, game_datetime NULLS FIRST, home_team NULLS FIRST,
                 away_team NULLS FIRST, home_team_goals NULLS FIRST, away_team_goals NULLS FIRST,
                 home_team_xg NULLS FIRST, away_team_xg NULLS FIRST) = 1
), merged AS (
    SELECT match_id,
           if(s.match_id IS NULL OR i.fetched_at > s.fetched_at, i.content, s.content) AS content,
           greatest(s.fetched_at, i.fetched_at) AS fetched_at,
           CASE WHEN s.match_id IS NULL THEN 'inserted'
                WHEN i.fetched_at > s.fetched_at AND i.content IS DISTINCT FROM s.content THEN 'updated'
                ELSE 'unchanged' END AS merge_action
    FROM stored s FULL JOIN incoming i USING (match_id)
)
SELECT match_id, unnest(content), fetched_at, merge_action FROM merged
