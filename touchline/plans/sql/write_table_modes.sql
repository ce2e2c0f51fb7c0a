-- uses: match_data
SELECT write_mode, attempt, succeeded,
       written_copies * (SELECT count(*) FROM match_data) AS written_rows,
       stored_copies * (SELECT count(*) FROM match_data) AS stored_rows
FROM (VALUES ('replace', 1, true, 1, 1), ('replace', 2, true, 1, 1),
             ('append', 1, true, 1, 1), ('append', 2, true, 1, 2),
             ('fail', 1, true, 1, 1), ('fail', 2, false, 0, 1))
     AS attempts(write_mode, attempt, succeeded, written_copies, stored_copies)
