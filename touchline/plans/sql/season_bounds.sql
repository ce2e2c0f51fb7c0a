-- uses: clean_results
SELECT season, min(game_datetime) AS game_datetime_min, max(game_datetime) AS game_datetime_max
FROM clean_results GROUP BY season
