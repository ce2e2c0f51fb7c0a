WITH lists AS (
    SELECT file_id, league,
           CASE WHEN json_valid(content) THEN json_extract(content, '$.matches[*]') END AS entries
    FROM landed_files WHERE feed = 'fixtures'
), entries AS (
    SELECT file_id, league, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM lists
)
SELECT file_id, entry_no::INTEGER AS entry_no, league AS competition,
       CASE WHEN json_type(entry, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(entry ->> '$.id' AS BIGINT) END AS fixture_id,
       entry ->> '$.status' AS status,
       CASE WHEN json_type(entry, '$.matchday') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(entry ->> '$.matchday' AS INTEGER) END AS matchday,
       CASE WHEN regexp_full_match(entry ->> '$.utcDate', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
            THEN TRY_CAST(left(entry ->> '$.utcDate', 19) AS TIMESTAMP) END AS game_datetime,
       entry ->> '$.season.startDate' AS season_start_date,
       entry ->> '$.season.endDate' AS season_end_date,
       entry ->> '$.homeTeam.name' AS home_team,
       entry ->> '$.awayTeam.name' AS away_team
FROM entries
