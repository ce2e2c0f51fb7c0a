-- uses: match_data, unplayed_games
SELECT 'match_data' AS table_name, count(*) AS written_rows, count(*) AS stored_rows FROM match_data
UNION ALL
SELECT 'unplayed_games', count(*), count(*) FROM unplayed_games
