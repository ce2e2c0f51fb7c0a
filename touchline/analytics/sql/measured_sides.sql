-- Both sides of the valid matches whose ten measures are all present and not negative.
-- uses: measured_matches
SELECT match_id, league, season, game_datetime,
       unnest(['home', 'away']) AS venue, unnest([home_team, away_team]) AS team,
       unnest([home_team_goals, away_team_goals]) AS goals, unnest([home_team_xg, away_team_xg]) AS xg,
       unnest([home_team_shots, away_team_shots]) AS shots,
       unnest([away_team_shots, home_team_shots]) AS shots_against,
       unnest([home_team_shotsontarget, away_team_shotsontarget]) AS on_target,
       unnest([home_team_possession, away_team_possession]) AS possession,
       unnest([home_team_fouls, away_team_fouls]) AS fouls,
       unnest([home_team_offside, away_team_offside]) AS offside
FROM measured_matches WHERE COLUMNS('_(shots|shotsontarget|possession|fouls|offside)$') >= 0
