-- Each valid match as seen from both of its sides.
-- uses: valid_matches
SELECT *, regexp_extract(season, '^-?\d+')::BIGINT AS start_year,
       CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END
           AS points
FROM (
    SELECT match_id, league, season, game_datetime, 'home' AS venue,
           home_team AS team, away_team AS opponent,
           home_team_goals AS goals_for, away_team_goals AS goals_against,
           home_team_xg AS xg_for, away_team_xg AS xg_against
    FROM valid_matches
    UNION ALL
    SELECT match_id, league, season, game_datetime, 'away', away_team, home_team,
           away_team_goals, home_team_goals, away_team_xg, home_team_xg
    FROM valid_matches
)
