-- uses: valued_next_round
SELECT * EXCLUDE (competition, snapshot_id) FROM valued_next_round
