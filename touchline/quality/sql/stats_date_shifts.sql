-- uses: valid_matches, clean_match_stats
WITH nearby AS (
    SELECT match_id, league, game_datetime, s.game_date AS stats_date,
           (s.game_date - game_datetime::DATE)::INTEGER AS day_shift, count(*) AS stats_rows
    FROM valid_matches JOIN clean_match_stats s USING (home_team, away_team)
    WHERE abs(s.game_date - game_datetime::DATE) <= 1 GROUP BY ALL
)
SELECT * FROM nearby
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY abs(day_shift), day_shift) = 1
    AND day_shift <> 0
