-- Every statistics row, with a typed day and finite measures.
SELECT league,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             AND date NOT LIKE '0000%'
            THEN TRY_CAST(date AS TIMESTAMP)::DATE END AS game_date,
       home_team, away_team,
       CASE WHEN isfinite(COLUMNS('.+_team_.+')) THEN COLUMNS('.+_team_.+') END AS "\0",
       fetched_at
FROM match_stats
