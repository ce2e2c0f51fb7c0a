WITH fields AS (
    SELECT match_id, fetched_at,
           unnest(['datetime', 'h.title', 'a.title', 'goals.h', 'goals.a', 'xg.h', 'xg.a']) AS field_name,
           unnest([datetime, h.title, a.title, goals.h, goals.a, xg.h, xg.a]) AS new_value
    FROM (SELECT DISTINCT * FROM match_results)
)
SELECT match_id, fetched_at, field_name, lag(fetched_at) OVER versions AS previous_fetched_at,
       lag(new_value) OVER versions AS old_value, new_value
FROM fields
WINDOW versions AS (PARTITION BY match_id, field_name ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
