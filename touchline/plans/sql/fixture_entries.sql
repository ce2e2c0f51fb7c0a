-- Every entry of every snapshot, with its names as written.
SELECT snapshot_id, entry_no::INTEGER AS entry_no, competition, fetched_at,
       entry.id AS fixture_id, entry.status AS status, entry.matchday AS matchday,
       left(entry.season.startDate, 4) || '-' || left(entry.season.endDate, 4) AS season,
       CASE WHEN regexp_full_match(entry.utcDate, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
             AND entry.utcDate NOT LIKE '0000%'
            THEN TRY_CAST(left(entry.utcDate, 19) AS TIMESTAMP) END AS game_datetime,
       entry.homeTeam.name AS home_name, entry.awayTeam.name AS away_name
FROM (SELECT snapshot_id, competition, fetched_at,
             unnest(matches) AS entry, generate_subscripts(matches, 1) AS entry_no
      FROM fixture_snapshots)
