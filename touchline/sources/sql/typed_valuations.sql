-- Every valuation, with a typed time and a finite value.
SELECT player_id,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             AND date NOT LIKE '0000%'
            THEN TRY_CAST(date AS TIMESTAMP) END AS valued_at,
       CASE WHEN isfinite(market_value_in_eur) THEN market_value_in_eur END AS market_value_in_eur,
       current_club_name, fetched_at
FROM player_valuations
