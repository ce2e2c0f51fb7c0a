-- The results rows of the configured league seasons, with their keys.
-- uses: typed_results
SELECT *, game_datetime::DATE AS game_date, strftime(game_datetime, '%H:%M:%S') AS game_time
FROM typed_results r
WHERE EXISTS (SELECT 1 FROM league_config c
              WHERE c.league = r.league AND list_contains(c.seasons, r.season_year))
