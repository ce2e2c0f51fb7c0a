-- The records of each league season's latest results file that has any.
-- uses: read_result_files
SELECT r.*, f.fetched_at
FROM read_result_files r JOIN landed_files f USING (file_id)
QUALIFY rank() OVER (PARTITION BY r.league, r.season_year ORDER BY f.fetched_at DESC, file_id DESC) = 1
