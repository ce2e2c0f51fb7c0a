WITH lines AS (
    SELECT file_id, league, season_year, unnest(string_split(content, chr(10))) AS line
    FROM landed_files WHERE feed = 'results'
), records AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS record FROM lines
), fields AS (
    SELECT file_id, league, season_year,
           record ->> '$.id' AS id, record ->> '$.datetime' AS datetime,
           record ->> '$.h.title' AS home_team, record ->> '$.a.title' AS away_team,
           record ->> '$.goals.h' AS goals_h, record ->> '$.goals.a' AS goals_a,
           record ->> '$.xG.h' AS xg_h, record ->> '$.xG.a' AS xg_a
    FROM records WHERE json_type(record) = 'OBJECT'
)
SELECT file_id, league, season_year,
       CASE WHEN regexp_full_match(id, '\d{1,18}') THEN TRY_CAST(id AS BIGINT) END AS match_id,
       CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN TRY_CAST(datetime AS TIMESTAMP) END AS game_datetime,
       home_team, away_team,
       CASE WHEN regexp_full_match(goals_h, '\d{1,9}') THEN TRY_CAST(goals_h AS INTEGER) END AS home_team_goals,
       CASE WHEN regexp_full_match(goals_a, '\d{1,9}') THEN TRY_CAST(goals_a AS INTEGER) END AS away_team_goals,
       CASE WHEN regexp_full_match(xg_h, '\d+(\.\d+)?') THEN TRY_CAST(xg_h AS DOUBLE) END AS home_team_xg,
       CASE WHEN regexp_full_match(xg_a, '\d+(\.\d+)?') THEN TRY_CAST(xg_a AS DOUBLE) END AS away_team_xg
FROM fields
