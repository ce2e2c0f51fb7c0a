-- uses: csv_cells
WITH texts AS (
    SELECT file_id,
           max(cell) FILTER (heading = 'player_id') AS player,
           max(cell) FILTER (heading = 'date') AS date,
           max(cell) FILTER (heading = 'market_value_in_eur') AS amount,
           max(cell) FILTER (heading = 'current_club_name') AS current_club_name
    FROM csv_cells WHERE feed = 'valuations' GROUP BY file_id, line_no
)
SELECT file_id,
       CASE WHEN regexp_full_match(player, '\d{1,18}') THEN TRY_CAST(player AS BIGINT) END AS player_id,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN TRY_CAST(date AS TIMESTAMP) END AS valued_at,
       CASE WHEN regexp_full_match(amount, '-?\d+(\.\d+)?') THEN TRY_CAST(amount AS DOUBLE) END
           AS market_value_in_eur,
       current_club_name
FROM texts
