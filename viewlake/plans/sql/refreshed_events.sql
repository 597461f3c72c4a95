-- uses: backfilled_events
SELECT * FROM raw_events UNION ALL BY NAME SELECT * FROM backfilled_events
