-- The entries of each competition's latest snapshot.
-- uses: fixture_listings
SELECT * FROM fixture_listings
WHERE snapshot_id IN (
    SELECT snapshot_id FROM fixture_snapshots
    QUALIFY row_number() OVER (PARTITION BY competition ORDER BY fetched_at DESC, snapshot_id DESC) = 1)
