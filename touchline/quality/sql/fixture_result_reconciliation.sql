-- uses: current_listings, valid_matches
SELECT competition, entry_no, status, f.game_datetime, f.home_team, f.away_team, match_id,
       CASE WHEN status IS DISTINCT FROM 'FINISHED'
                THEN if(match_id IS NULL, 'open', 'unexpected_result')
            WHEN match_id IS NULL THEN 'result_missing'
            WHEN m.game_datetime = f.game_datetime THEN 'confirmed'
            ELSE 'kickoff_differs' END AS verdict
FROM current_listings f LEFT JOIN valid_matches m USING (season, home_team, away_team)
QUALIFY row_number() OVER (
    PARTITION BY competition, entry_no
    ORDER BY abs(epoch(m.game_datetime) - epoch(f.game_datetime)), match_id) = 1
