-- uses: csv_cells
WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN TRY_CAST(cell AS TIMESTAMP)::DATE END AS as_day,
           CASE WHEN regexp_full_match(cell, '-?\d+(\.\d+)?')
                  OR heading LIKE '%possession' AND regexp_full_match(cell, '-?\d+(\.\d+)?%')
                THEN TRY_CAST(rtrim(cell, '%') AS DOUBLE) END AS as_number
    FROM csv_cells WHERE feed = 'stats'
)
SELECT file_id,
       max(cell) FILTER (heading = 'league') AS league,
       max(as_day) FILTER (heading = 'date') AS game_date,
       max(cell) FILTER (heading = 'home_team') AS home_team,
       max(cell) FILTER (heading = 'away_team') AS away_team,
       max(as_number) FILTER (heading = 'home_team_shots') AS home_team_shots,
       max(as_number) FILTER (heading = 'away_team_shots') AS away_team_shots,
       max(as_number) FILTER (heading = 'home_team_shotsontarget') AS home_team_shotsontarget,
       max(as_number) FILTER (heading = 'away_team_shotsontarget') AS away_team_shotsontarget,
       max(as_number) FILTER (heading = 'home_team_possession') AS home_team_possession,
       max(as_number) FILTER (heading = 'away_team_possession') AS away_team_possession,
       max(as_number) FILTER (heading = 'home_team_fouls') AS home_team_fouls,
       max(as_number) FILTER (heading = 'away_team_fouls') AS away_team_fouls,
       max(as_number) FILTER (heading = 'home_team_offside') AS home_team_offside,
       max(as_number) FILTER (heading = 'away_team_offside') AS away_team_offside
FROM typed GROUP BY file_id, line_no
