-- uses: current_listings
SELECT competition, entry_no, matchday,
       first_value(matchday) OVER (PARTITION BY competition ORDER BY entry_no) AS first_listed_matchday,
       season, game_datetime, home_team, away_team
FROM current_listings WHERE status = 'SCHEDULED' AND matchday IS NOT NULL
QUALIFY matchday = min(matchday) OVER (PARTITION BY competition)
