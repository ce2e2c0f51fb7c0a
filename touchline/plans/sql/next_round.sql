-- The next round's fixtures, with the snapshot and the place in its list that they came from.
-- uses: current_listings
SELECT competition, snapshot_id, entry_no, first_value(season) OVER listed AS season, game_datetime,
       game_datetime::DATE AS game_date, strftime(game_datetime, '%H:%M:%S') AS game_time,
       home_team, away_team
FROM current_listings WHERE status = 'SCHEDULED'
WINDOW listed AS (PARTITION BY snapshot_id ORDER BY entry_no)
QUALIFY matchday = first_value(matchday) OVER listed
