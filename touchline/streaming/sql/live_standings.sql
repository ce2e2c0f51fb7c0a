-- uses: league_table
SELECT league, season, team, played, goals_for, goals_against, points FROM league_table
