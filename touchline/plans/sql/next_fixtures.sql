-- uses: next_round
SELECT season, game_datetime, game_date, game_time, home_team, away_team FROM next_round
