-- uses: valid_matches
SELECT match_id, first_value(match_id) OVER game AS original_id, league,
       game_datetime::DATE AS game_date, home_team, away_team,
       home_team_goals = first_value(home_team_goals) OVER game
           AND away_team_goals = first_value(away_team_goals) OVER game AS same_score
FROM valid_matches
WINDOW game AS (PARTITION BY game_datetime::DATE, home_team, away_team ORDER BY match_id)
QUALIFY row_number() OVER game > 1
