-- Every results row, flat and typed.
SELECT match_id, league, season_year,
       season_year || '-' || (season_year::BIGINT + 1) AS season,
       CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             AND datetime NOT LIKE '0000%'
            THEN TRY_CAST(datetime AS TIMESTAMP) END AS game_datetime,
       h.title AS home_team,
       a.title AS away_team,
       CASE WHEN regexp_full_match(goals.h, '\d{1,9}') THEN TRY_CAST(goals.h AS INTEGER) END AS home_team_goals,
       CASE WHEN regexp_full_match(goals.a, '\d{1,9}') THEN TRY_CAST(goals.a AS INTEGER) END AS away_team_goals,
       CASE WHEN regexp_full_match(xg.h, '\d+(\.\d+)?') THEN TRY_CAST(xg.h AS DOUBLE) END AS home_team_xg,
       CASE WHEN regexp_full_match(xg.a, '\d+(\.\d+)?') THEN TRY_CAST(xg.a AS DOUBLE) END AS away_team_xg,
       fetched_at
FROM match_results
