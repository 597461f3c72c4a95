-- Every snapshot of the lifetime totals.
-- uses: typed_stats_snapshot
SELECT * RENAME (ingest_date AS snapshot_date) FROM typed_stats_snapshot
