-- Each valid match with its current statistics.
-- uses: valid_matches, aliased_stats
WITH fitting AS (
    SELECT m.match_id, s.*
    FROM valid_matches m JOIN aliased_stats s
        ON s.game_date = m.game_datetime::DATE
       AND m.home_team IN (s.home_team, s.home_alias) AND m.away_team IN (s.away_team, s.away_alias)
    QUALIFY s.fetched_at = max(s.fetched_at) OVER (PARTITION BY m.match_id)
), highest AS (
    SELECT match_id, max(COLUMNS('.+_team_.+')) AS "\0" FROM fitting GROUP BY match_id
)
SELECT m.*, s.match_id IS NOT NULL AS has_stats, s.* EXCLUDE (match_id)
FROM valid_matches m LEFT JOIN highest s ON s.match_id = m.match_id
