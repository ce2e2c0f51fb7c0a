-- uses: typed_results, typed_stats, typed_valuations
WITH checked AS (
    SELECT 'results' AS feed, fetched_at, game_datetime IS NULL AS no_time,
           coalesce(home_team, '') = '' OR coalesce(away_team, '') = '' AS no_name,
           list_count([home_team_goals, away_team_goals, home_team_xg, away_team_xg]) < 4 AS no_number
    FROM typed_results
    UNION ALL
    SELECT 'stats', fetched_at, game_date IS NULL,
           coalesce(home_team, '') = '' OR coalesce(away_team, '') = '',
           list_count([*COLUMNS('.+_team_.+')]) < 10
    FROM typed_stats
    UNION ALL
    SELECT 'valuations', fetched_at, valued_at IS NULL, coalesce(current_club_name, '') = '',
           player_id IS NULL OR market_value_in_eur IS NULL
    FROM typed_valuations
), different AS (
    SELECT feed, date_trunc('month', fetched_at)::DATE AS fetch_month, count(*) AS distinct_rows
    FROM (SELECT 'results' AS feed, fetched_at FROM (SELECT DISTINCT * FROM match_results)
          UNION ALL SELECT 'stats', fetched_at FROM (SELECT DISTINCT * FROM match_stats)
          UNION ALL SELECT 'valuations', fetched_at FROM (SELECT DISTINCT * FROM player_valuations))
    GROUP BY ALL
), counted AS (
    SELECT feed, date_trunc('month', fetched_at)::DATE AS fetch_month, count(*) AS row_count,
           count(*) FILTER (no_time) AS unreadable_times, count(*) FILTER (no_name) AS missing_names,
           count(*) FILTER (no_number) AS missing_numbers
    FROM checked GROUP BY ALL
)
SELECT counted.*, row_count - distinct_rows AS repeated_rows
FROM counted JOIN different USING (feed, fetch_month)
