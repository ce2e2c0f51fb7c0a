-- uses: known_names
WITH renames AS (
    SELECT * FROM team_aliases WHERE team <> raw_name
), flagged AS (
    SELECT feed, raw_name, team,
           EXISTS (SELECT 1 FROM renames o WHERE o.feed = r.feed AND o.raw_name = r.team) AS chained,
           EXISTS (SELECT 1 FROM renames o WHERE o.raw_name = r.team AND o.team = r.raw_name) AS reversed,
           EXISTS (SELECT 1 FROM renames o
                   WHERE o.feed <> r.feed AND o.raw_name = r.raw_name AND o.team <> r.team) AS disputed,
           team NOT IN (SELECT name FROM known_names) AS unknown_target
    FROM renames r
)
SELECT * FROM flagged WHERE chained OR reversed OR disputed OR unknown_target
