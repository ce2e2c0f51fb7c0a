-- uses: valued_matches
WITH upsets AS (
    SELECT league, match_id, season, home_team AS winner, away_team AS loser,
           home_team_goals AS winner_goals, away_team_goals AS loser_goals,
           away_value / home_value AS value_ratio
    FROM valued_matches WHERE home_team_goals > away_team_goals AND home_value < away_value
    UNION ALL
    SELECT league, match_id, season, away_team, home_team, away_team_goals, home_team_goals,
           home_value / away_value
    FROM valued_matches WHERE away_team_goals > home_team_goals AND away_value < home_value
)
SELECT league,
       row_number() OVER (PARTITION BY league ORDER BY value_ratio DESC, match_id)::INTEGER AS upset_rank,
       * EXCLUDE (league)
FROM upsets QUALIFY upset_rank <= 10
